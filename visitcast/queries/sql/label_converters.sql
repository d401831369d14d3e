SELECT clientid, (count(hit.transaction.transactionid) > 0)::BIGINT AS has_converted FROM {{all_hits}} GROUP BY ALL
