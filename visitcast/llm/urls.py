"""URL filtering that follows redirects and canonical links, so aliases of a blocked page are also blocked."""

import string
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitcast.llm.components import connected_components
from visitcast.operators.joins import SaltedGroups
from visitcast.sources.tables import materialise

RULE_SCHEMA = "verdict string, host string, path string"

# Comments and scripts are matched only to skip the tags inside them.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^[\s\d.]*+[;,]\s*+(?:url\s*+=\s*+)?+['"]?([^'"]*)"""
_MAX_HOST_LABELS = 127


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, alias_group, blocked_by) for each (page_id, url, html) row.

    `rules` has columns (verdict, host, path), where verdict is allow or block. A rule matches its host and all
    subdomains by path prefix. The longest rule takes precedence; ties prefer the longer host, then allow.

    URLs are aliases if a chain of canonical links, meta refresh tags or `redirects` (url, target) connects them in
    either direction. `alias_group` is the smallest URL in the group. A page that matches a rule gets its verdict, so
    an explicit allow is never overridden. Any other page is blocked if a rule blocks one of its aliases, crawled or
    not, with `blocked_by` set to the smallest such alias. All remaining pages are allowed.

    A URL that is null or lacks `://` has an empty host and path and no aliases. Null HTML yields no links, and rules
    containing nulls are ignored. Duplicate rows get the same result, and extra columns are ignored.
    """
    parsed_pages = pages.select(
        "page_id", F.col("url").cast("string"), _extract_link_targets().alias("targets")
    )
    parsed_pages = materialise(parsed_pages)
    links = parsed_pages.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    edges = links.select(
        _normalize_url(F.col("url")),
        _normalize_url(F.arrow_udf(_resolve_urls, "string")("url", "target")),
    )

    pages_with_rules = _with_matching_rule(
        parsed_pages.drop("targets"), rules
    ).withColumn("address", _normalize_url(F.col("url")))
    address_groups = SaltedGroups(pages_with_rules, "address", spread_by="page_id")
    aliases = address_groups.summary().join(
        _build_alias_groups(edges, rules), "address"
    )
    return address_groups.attach(aliases, "left").selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(verdict, if(blocked_by IS NULL, 'allow', 'block')) AS verdict",
        "coalesce(alias_group, address) AS alias_group",
        "if(rule IS NULL, blocked_by, NULL) AS blocked_by",
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    """Lowercase the scheme and host, default an empty path to `/`, and drop the fragment."""
    origin, path_and_query = (
        F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    return F.when(
        url.contains("://"), F.concat(_ascii_lower(origin), F.lit("/"), path_and_query)
    )


def _extract_link_targets() -> Column:
    """Extract the unresolved targets of canonical links and meta refresh tags from the `html` column."""

    def extract_attribute(tag: Column, name: str) -> Column:
        value = F.regexp_extract(
            tag, rf"""(?is)\s{name}\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+)""", 1
        )
        return F.regexp_replace(value, r"""^["']|["']\z""", "")

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.ilike("meta%") & extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        refresh_target = F.regexp_extract(
            extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        raw_target = F.when(is_canonical, extract_attribute(tag, "href")).when(
            is_refresh, refresh_target
        )
        return F.replace(F.trim(raw_target), F.lit("&amp;"), F.lit("&"))

    tags = F.array_remove(
        F.regexp_extract_all(F.col("html").cast("string"), F.lit(_HTML_TAG_PATTERN), 1),
        "",
    )
    return F.filter(F.transform(tags, extract_target), lambda target: target != "")


def _resolve_urls(urls: pa.Array, targets: pa.Array) -> pa.Array:
    """Resolve each target against its base URL, returning null if either is missing or cannot be parsed."""

    def resolve(url: str | None, target: str | None) -> str | None:
        try:
            return urljoin(url, target) if url and target else None
        except ValueError:
            return None

    return pa.array(map(resolve, urls.to_pylist(), targets.to_pylist()), pa.string())


def _with_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the host and path of `url`, plus the best matching rule and its verdict. Looks up rules once per host."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host_groups = SaltedGroups(
        df.withColumns({"host": _ascii_lower(host), "path": path}),
        "host",
        spread_by="*",
    )

    valid_rules = rules.where(
        "verdict IN ('allow', 'block') AND host != '' AND path IS NOT NULL"
    )
    candidate_rules = valid_rules.select(
        _ascii_lower(F.col("host")).alias("domain"), "path", "verdict"
    ).selectExpr(
        "domain",
        "struct(length(domain || path) AS size, length(domain) AS host_size, verdict = 'allow' AS allows, "
        "domain || path AS name, path AS prefix, verdict) AS candidate",
    )
    depths = f"sequence(1, least(size(split(host, '[.]')), {_MAX_HOST_LABELS}))"
    domains = F.expr(
        f"explode(transform({depths}, depth -> substring_index(host, '.', -depth)))"
    )
    distinct_hosts = host_groups.summary()
    rules_by_host = (
        distinct_hosts.withColumn("domain", domains)
        .join(candidate_rules, "domain")
        .groupBy(*distinct_hosts.columns)
    )
    candidates_df = host_groups.attach(
        rules_by_host.agg(F.collect_set("candidate").alias("candidates")), "left"
    )
    best_match = F.expr(
        "array_max(filter(candidates, candidate -> startswith(path, candidate.prefix)))"
    )
    return candidates_df.withColumns(
        {"rule": best_match["name"], "verdict": best_match["verdict"]}
    ).drop("candidates")


def _build_alias_groups(edges: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (address, alias_group, blocked_by) for each normalised URL that has an alias."""
    members = connected_components(edges).selectExpr(
        "explode(array(node, root)) AS url", "root AS alias_group"
    )
    groups = SaltedGroups(
        _with_matching_rule(members.distinct(), rules), "alias_group", spread_by="url"
    )
    aliases = groups.attach(
        groups.summary(blocked_by="min(if(verdict = 'block', url, NULL))")
    )
    return aliases.selectExpr("url AS address", "alias_group", "blocked_by")
