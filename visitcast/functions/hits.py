"""SQL expressions over the hits nested in a session row.

A *hit rule* is a SQL predicate on a single hit, with flattened fields referenced as `hit.<field>`:

    hit.eventcategory = 'account' AND hit.eventaction = 'create'

A lambda over the full hit struct would make Spark read every field of every hit. These expressions use
the `flat_hits` column instead, which `operators.hits.select_with_hits` builds by zipping only the
referenced fields, so nested schema pruning limits the scan to those leaf fields.
"""

import re
from collections.abc import Iterable

from visitcast.functions.sql import literal

HIT_FIELDS = {
    "hitnumber": "hits.hitnumber",
    "time": "hits.time",
    "type": "hits.type",
    "isinteraction": "hits.isinteraction",
    "pagepath": "hits.page.pagepath",
    "eventcategory": "hits.eventinfo.eventcategory",
    "eventaction": "hits.eventinfo.eventaction",
    "transactionid": "hits.transaction.transactionid",
    "transactionrevenue": "hits.transaction.transactionrevenue",
    "product": "hits.product",
}

HIT_TIMESTAMP_MS = "(visitstarttime * 1000 + hit.time)"

IS_INTERACTION = "hit.isinteraction"
HAS_TRANSACTION = "hit.transactionid IS NOT NULL"
# The shop's payment and order confirmation pages.
ON_PAYMENT_PAGE = "contains(hit.pagepath, '/buy/processPayU')"
ON_SUCCESS_PAGE = "contains(lower(hit.pagepath), '/buy/success/')"

_HIT_FIELD_PATTERN = re.compile(rf"\bhit\.({'|'.join(HIT_FIELDS)})\b")


def is_event(category: str, action: str | None = None) -> str:
    """Build a rule that matches the exact event category and, optionally, action."""
    rule = f"hit.eventcategory = {literal(category)}"
    return rule if action is None else f"{rule} AND hit.eventaction = {literal(action)}"


def has_brand_impression(brand: str) -> str:
    """Build a rule that matches hits with a product impression for the brand."""
    return f"exists(hit.product, item -> item.isimpression AND item.productbrand = {literal(brand)})"


def any_of(rules: Iterable[str]) -> str:
    """Combine `rules` with OR."""
    return " OR ".join(f"({rule})" for rule in rules)


def get_referenced_fields(expression: str) -> list[str]:
    """Return the hit fields referenced by an expression."""
    referenced = set(_HIT_FIELD_PATTERN.findall(expression.lower()))
    return [field for field in HIT_FIELDS if field in referenced]


def any_hit(rule: str) -> str:
    """Check whether any hit in the row matches the rule. Never null."""
    return f"coalesce(exists(flat_hits, hit -> {rule}), false)"


def count_hits(rule: str) -> str:
    """Count the hits in the row that match the rule. Never null."""
    return f"coalesce(array_size(filter(flat_hits, hit -> {rule})), 0)"


def hit_values(value_expr: str, rule: str) -> str:
    """Build an array by evaluating `value_expr` for each hit in the row that matches the rule."""
    return f"transform(filter(flat_hits, hit -> {rule}), hit -> {value_expr})"


def first_hit_position(rule: str) -> str:
    """Return the smallest (visitid, hitnumber) among the row's matching hits, or null if none match."""
    merge_lambda = f"(lowest, hit) -> if(lowest <= hit.hitnumber, lowest, if({rule}, hit.hitnumber, lowest))"
    finish_lambda = (
        "lowest -> if(lowest IS NULL, NULL, struct(visitid, lowest AS hitnumber))"
    )
    return f"aggregate(flat_hits, bigint(NULL), {merge_lambda}, {finish_lambda})"
