"""Plain DuckDB statements of the corpus runs that SQL can state. The tests hold the runs to them."""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT
    doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = max(doc_id) OVER same_text AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

# Each page's own rule and that rule's verdict. What aliases add to it is not stated here.
PAGE_RULES_SQL = """
WITH rules (verdict, domain, prefix) AS (
    VALUES
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
), parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
