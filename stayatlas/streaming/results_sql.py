"""Batch DuckDB queries defining the expected results of streaming jobs that do not parse HTML."""

from stayatlas.plans.terms_sql import (
    ALL_FIELDS,
    CHUNK_METRIC_PATTERN,
    PRICE_DOLLARS,
    HOTELS,
    VALIDATED_LINES_CTE,
    SEARCHES_CTE,
    build_index_ctes,
    build_sessions_cte,
    utc_day,
)

ACTIVITY_RATES = f"""
SELECT to_timestamp((floor(epoch(ts) / 300) - back) * 300) AS window_start, run_id,
    CASE WHEN metric = 'WORLD' THEN metric
        WHEN regexp_full_match(metric, {CHUNK_METRIC_PATTERN}) THEN split_part(metric, '_', 1)
        ELSE 'UNKNOWN' END AS stage,
    sum(value)::BIGINT AS pages
FROM (SELECT DISTINCT *, unnest([0, 1]) AS back FROM activity_points) GROUP BY ALL"""

UPSERTED_DOCUMENTS = f"""WITH {HOTELS}, {VALIDATED_LINES_CTE}
FROM (SELECT {ALL_FIELDS}, stored_at AS updated_at, NULL::BIGINT AS line_id FROM hotels
      UNION ALL SELECT {ALL_FIELDS}, sent_at, line_id FROM judged_lines WHERE url <> '#')
QUALIFY row_number()
    OVER (PARTITION BY url ORDER BY updated_at DESC, line_id DESC NULLS LAST) = 1"""

INDEX_STATISTICS = f"""WITH {build_index_ctes("hotel_docs")}
SELECT field, term, df, min(stored_at) AS first_stored_at, n_docs, avgdl
FROM hotel_docs_statistics JOIN hotel_docs_postings USING (field, term)
JOIN hotel_docs USING (doc_id) GROUP BY ALL"""

PRICE_CHANGES = f"""
SELECT doc_id, url, stored_at,
    lag(dollars) OVER (PARTITION BY url ORDER BY stored_at, doc_id) AS old_dollars,
    dollars AS new_dollars, dollars - old_dollars AS difference
FROM (SELECT *, {PRICE_DOLLARS} AS dollars FROM hotel_docs)
WHERE url <> '#' AND dollars IS NOT NULL QUALIFY difference <> 0"""

SEARCH_SESSIONS = f"""WITH {SEARCHES_CTE}, {build_sessions_cte("searches", "visitor_id", 1800)}
SELECT visitor_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
    count(*) AS searches, first(text ORDER BY requested_at, request_id) AS first_text,
    last(text ORDER BY requested_at, request_id) AS last_text
FROM sessions WHERE visitor_id IS NOT NULL GROUP BY visitor_id, session"""

TRENDING_CITIES = f"""
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, country, city)::INT AS rank,
    country, city, count(*) AS views
FROM (SELECT DISTINCT view_id, doc_id, {utc_day("viewed_at")} AS day FROM card_views)
JOIN hotel_docs USING (doc_id) WHERE country IS NOT NULL AND city IS NOT NULL
GROUP BY day, country, city QUALIFY rank <= 10"""
