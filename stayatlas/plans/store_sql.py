"""DuckDB SQL equivalents of the jobs in `stayatlas.plans.store`."""

from stayatlas.plans.terms_sql import (
    ALL_FIELDS,
    PRICE_DOLLARS,
    HOTELS,
    VALIDATED_LINES_CTE,
    HAS_LOCATION,
    NOT_PLACEHOLDER,
    rating_or_null,
)
from stayatlas.schemas import FIELD_TYPES, FIELDS, FLOAT, SCORES

LOAD_DOCUMENT_LINES = (
    f"WITH {VALIDATED_LINES_CTE} SELECT * EXCLUDE (sent_at) FROM judged_lines"
)

_FINITE_FIELDS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" if dtype == FLOAT else name
    for name, dtype in FIELD_TYPES.items()
)
EXPORT_DOCUMENT_LINES = f"SELECT doc_id, run_id, {_FINITE_FIELDS} FROM hotel_docs"

COMPACT_STORE = f"""WITH {HOTELS}
SELECT doc_id, run_id, stored_at, {ALL_FIELDS}, copies, first_stored_at
FROM hotels JOIN (SELECT url, count(*) AS copies, min(stored_at) AS first_stored_at
                  FROM hotel_docs GROUP BY url) USING (url)"""

_KNOWN_RATINGS = ", ".join(
    f"({rating_or_null(name)})::DOUBLE AS {name}" for name in ("rate", *SCORES)
)
DECODE_SENTINELS = f"""
SELECT doc_id, 'ok' AS page_status,
    CASE hotel_clean WHEN -3 THEN 'parse_failed' WHEN -2 THEN 'fetch_failed' ELSE 'ok' END
        AS review_status,
    CASE WHEN {HAS_LOCATION} THEN latitude::DOUBLE END AS latitude,
    CASE WHEN {HAS_LOCATION} THEN longitude::DOUBLE END AS longitude,
    {_KNOWN_RATINGS}, nullif(price, 'N/A') AS price, {PRICE_DOLLARS} AS dollars
FROM hotel_docs WHERE {NOT_PLACEHOLDER}
UNION ALL BY NAME
SELECT doc_id, if(hotel_clean = -4, 'parse_failed', 'fetch_failed') AS page_status
FROM hotel_docs WHERE url = '#'"""

HOTEL_HISTORY = """
WITH marked AS (
    SELECT *, (name, rate, price) IS DISTINCT FROM lag((name, rate, price))
        OVER (PARTITION BY url ORDER BY stored_at, doc_id) AS opens
    FROM hotel_docs WHERE url <> '#'),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY url ORDER BY stored_at, doc_id)::INT AS version
    FROM marked)
SELECT url, version, name, rate, price, min(stored_at) AS valid_from,
    lead(min(stored_at)) OVER (PARTITION BY url ORDER BY version) AS valid_to, count(*) AS docs
FROM numbered GROUP BY url, version, name, rate, price"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in sorted(FIELDS)
)
RUN_DIFFERENCES = f"""
WITH runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT run_id FROM hotel_docs) QUALIFY previous_run_id IS NOT NULL),
docs AS (
    SELECT * EXCLUDE (run_id, pictures), run_id AS run,
        (list_sort(list_distinct(pictures)), list_count(pictures) < len(pictures)) AS pictures
    FROM hotel_docs WHERE url <> '#'
    QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY stored_at DESC, doc_id DESC) = 1),
compared AS (
    SELECT run_id, url, previous_run_id, concat_ws(',', {_CHANGED_FIELDS}) AS differing,
        CASE WHEN a.doc_id IS NULL THEN 'added' WHEN b.doc_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change
    FROM (FROM runs JOIN docs ON run = previous_run_id) a
    FULL JOIN (FROM runs JOIN docs ON run = run_id) b USING (run_id, previous_run_id, url))
SELECT run_id, url, previous_run_id, change,
    CASE WHEN change = 'changed' THEN differing END AS changed_fields
FROM compared WHERE differing <> ''"""

LAST_GOOD_SCORES = f"""WITH {HOTELS},
sources AS (
    SELECT url, doc_id AS source_doc_id, stored_at AS scored_at,
        {", ".join(f"{rating_or_null(score)} AS {score}" for score in SCORES)}
    FROM hotel_docs WHERE {" OR ".join(f"{score} BETWEEN 0 AND 10" for score in SCORES)}
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY stored_at DESC, doc_id DESC) = 1)
SELECT url, doc_id, source_doc_id, scored_at,
    coalesce(source_doc_id <> doc_id, false) AS repaired, {", ".join(SCORES)}
FROM (SELECT url, doc_id FROM hotels) LEFT JOIN sources USING (url)"""

STORE_QUALITY_REPORT = f"""
SELECT run_id, country, count(*) AS docs,
    count(*) FILTER (url = '#' AND hotel_clean IS DISTINCT FROM -4) AS fetch_failed,
    count(*) FILTER (url = '#' AND hotel_clean = -4) AS parse_failed,
    count(*) - count(url) AS no_url,
    count(nullif(url, '#')) - count(DISTINCT nullif(url, '#')) AS repeats,
    count(*) FILTER ({NOT_PLACEHOLDER} AND NOT {HAS_LOCATION}) AS unlocated,
    count(*) FILTER ({NOT_PLACEHOLDER} AND {rating_or_null("rate")} IS NULL) AS unrated,
    count(*) FILTER ({NOT_PLACEHOLDER} AND {rating_or_null("rate")} IS NULL AND rate <> -1) AS stray_rate,
    count(*) FILTER ({NOT_PLACEHOLDER} AND hotel_clean IN (-2, -3)) AS reviews_failed,
    count(*) FILTER ({NOT_PLACEHOLDER} AND {PRICE_DOLLARS} IS NULL) AS unpriced,
    count(*) FILTER ({NOT_PLACEHOLDER}
        AND coalesce(len(list_filter(pictures, lambda p: p NOT IN ('', '#'))), 0) = 0)
        AS no_pictures
FROM hotel_docs GROUP BY run_id, country"""
