"""DuckDB reference SQL for the cleaning queries, written for clarity rather than speed."""

from linksieve.settings import read_label_words

_LABEL_CASES = " ".join(
    f"WHEN $${word}$$ THEN {label}" for word, label in read_label_words().items()
)

TRIM_REGEX_ARGS = r"'^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'"

_HARMONIZED_CTES = rf"""
numbered AS (
    SELECT *, try_cast(regexp_extract(regexp_replace(label, {TRIM_REGEX_ARGS}), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                       AS DOUBLE) AS number
    FROM primary_feed
),
feeds AS (
    SELECT 1 AS source, line_no, url, CASE WHEN number = floor(number) THEN try_cast(number AS INT) END AS label,
           reported_at
    FROM numbered
    UNION ALL
    SELECT 2, line_no, url,
           CASE lower(regexp_replace(url_type, {TRIM_REGEX_ARGS})) {_LABEL_CASES} END,
           reported_at
    FROM secondary_feed
),
harmonized AS (
    SELECT *,
           coalesce(lower(rtrim(regexp_replace(regexp_replace(url, {TRIM_REGEX_ARGS}), '(?i)^(https?://)?(www\.)?', ''), '/')), '')
               AS normalized_url,
           lower(rtrim(regexp_replace(url, '(?i)^(https?://)?(www\.)?', ''), '/')) AS untrimmed_key
    FROM feeds
),
valid AS (SELECT * FROM harmonized WHERE label IS NOT NULL AND normalized_url <> '')
"""


def _deduplicate_sql(condition: str = "true") -> str:
    return f"""
    SELECT * FROM valid WHERE {condition}
    QUALIFY count(DISTINCT label) OVER (PARTITION BY normalized_url) = 1
        AND row_number() OVER (PARTITION BY normalized_url ORDER BY source, line_no) = 1
    """


WITH_CLEANED = f"""
WITH {_HARMONIZED_CTES},
conflicts AS (SELECT normalized_url FROM valid GROUP BY 1 HAVING count(DISTINCT label) > 1),
agreeing AS (SELECT * FROM valid ANTI JOIN conflicts USING (normalized_url)),
cleaned AS ({_deduplicate_sql()})
"""

HARMONIZE_SOURCES = f"""
WITH {_HARMONIZED_CTES}
SELECT source, line_no, url, label, normalized_url, (label IS NOT NULL AND normalized_url <> '')::INT AS is_valid
FROM harmonized
"""

CLEAN_SOURCES = f"{WITH_CLEANED} SELECT source, line_no, url, label FROM cleaned"

CLEAN_COMBINED = f"""
WITH {_HARMONIZED_CTES}
SELECT source, line_no, url, label,
       CASE WHEN count(DISTINCT label) OVER (PARTITION BY untrimmed_key) > 1 THEN 'conflict'
            WHEN row_number() OVER (PARTITION BY untrimmed_key ORDER BY source, line_no) = 1 THEN 'kept'
            ELSE 'duplicate' END AS disposition
FROM harmonized
"""

CLEAN_COMBINED_ANNOTATED = f"""
WITH {_HARMONIZED_CTES},
ordered AS (SELECT *, row_number() OVER (PARTITION BY untrimmed_key ORDER BY source, line_no) AS place FROM harmonized),
labels AS (
    SELECT untrimmed_key, coalesce(label::VARCHAR, 'nan') AS word, min(place) AS place FROM ordered GROUP BY 1, 2
),
listed AS (
    SELECT untrimmed_key, count(*) AS words, string_agg(word, ', ' ORDER BY place) AS found FROM labels GROUP BY 1
)
SELECT source, line_no, url, label,
       CASE WHEN words > 1 THEN 'conflict' WHEN place = 1 THEN 'kept' ELSE 'duplicate' END AS disposition,
       CASE WHEN words > 1 THEN 'Conflicting labels found: [' || found || ']' END AS conflict_info
FROM ordered JOIN listed ON ordered.untrimmed_key IS NOT DISTINCT FROM listed.untrimmed_key
"""

CONFLICT_REPORT = f"""
{WITH_CLEANED}
SELECT row_number() OVER (ORDER BY normalized_url, source, line_no) AS report_position, source, line_no, url, label
FROM valid SEMI JOIN conflicts USING (normalized_url)
"""

CLEANING_FUNNEL = f"""
{WITH_CLEANED}
SELECT s.source,
       (SELECT count(*) FROM harmonized WHERE source = s.source) AS raw_rows,
       (SELECT count(*) FROM harmonized WHERE source = s.source AND url IS NOT NULL AND label IS NOT NULL)
           AS loaded_rows,
       (SELECT count(*) FROM valid WHERE source = s.source) AS keyed_rows,
       (SELECT count(*) FROM agreeing WHERE source = s.source) AS conflict_free_rows,
       (SELECT count(DISTINCT normalized_url) FROM agreeing WHERE source = s.source) AS deduplicated_rows,
       (SELECT count(*) FROM cleaned WHERE source = s.source) AS final_rows,
       (SELECT count(*) FROM conflicts) AS conflict_keys,
       (SELECT count(*) FROM (SELECT 1 FROM agreeing GROUP BY normalized_url HAVING count(DISTINCT source) = 2))
           AS shared_keys
FROM (VALUES (1), (2)) AS s(source)
"""

SHARED_URLS = f"""
{WITH_CLEANED}
SELECT normalized_url, label,
       arg_min(url, line_no) FILTER (source = 1) AS primary_url,
       arg_min(url, line_no) FILTER (source = 2) AS secondary_url
FROM agreeing GROUP BY 1, 2 HAVING count(DISTINCT source) = 2
"""

SOURCE_LABEL_AGREEMENT = f"""
WITH {_HARMONIZED_CTES},
verdicts AS (
    SELECT normalized_url, source, count(*) AS reports,
           CASE WHEN count(DISTINCT label) > 1 THEN 'mixed' ELSE min(label)::VARCHAR END AS verdict
    FROM valid GROUP BY 1, 2
),
paired AS (
    SELECT coalesce(min(verdict) FILTER (source = 1), 'absent') AS primary_verdict,
           coalesce(min(verdict) FILTER (source = 2), 'absent') AS secondary_verdict, sum(reports) AS reports
    FROM verdicts GROUP BY normalized_url
)
SELECT primary_verdict, secondary_verdict, count(*) AS url_keys, sum(reports)::BIGINT AS feed_rows
FROM paired GROUP BY 1, 2
"""

MERGE_FEED_INCREMENT = f"""
{WITH_CLEANED},
earlier AS ({_deduplicate_sql("reported_at IS NULL OR reported_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'")})
SELECT normalized_url,
       CASE WHEN earlier.source IS NULL THEN 'inserted'
            WHEN (earlier.source, earlier.line_no) = (cleaned.source, cleaned.line_no) THEN 'unchanged'
            ELSE 'updated' END AS change_kind,
       cleaned.source, cleaned.line_no, cleaned.url, cleaned.label
FROM cleaned LEFT JOIN earlier USING (normalized_url)
UNION ALL
SELECT normalized_url, 'deleted', source, line_no, url, label FROM earlier ANTI JOIN cleaned USING (normalized_url)
"""
