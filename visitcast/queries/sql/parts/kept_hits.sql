-- The interactive hits that lie before their visitor's conversion point.
SELECT *
FROM {{all_hits}} h
WHERE hit.isinteraction AND NOT EXISTS (
    FROM {{first_conversion_point}} p
    WHERE p.clientid = h.clientid AND [p.visitid, p.hitnumber] <= [h.visitid, h.hit.hitnumber]
)
