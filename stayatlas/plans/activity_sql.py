"""DuckDB SQL reference implementations of the jobs in `stayatlas.plans.activity`."""

from stayatlas.plans.terms_sql import CHUNK_METRIC_PATTERN

_POINTS_CTE = f"""points AS (SELECT DISTINCT * FROM activity_points),
chunked AS (
    SELECT *, regexp_extract(metric, {CHUNK_METRIC_PATTERN}, 1) AS stage,
        try_cast(regexp_extract(metric, {CHUNK_METRIC_PATTERN}, 2) AS INT) AS chunk
    FROM points WHERE regexp_full_match(metric, {CHUNK_METRIC_PATTERN}))"""

ACTIVITY_TIMELINE = f"""WITH {_POINTS_CTE}
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, metric,
    sum(value)::BIGINT AS pages
FROM points GROUP BY ALL"""

CHUNK_PROGRESS = f"""WITH {_POINTS_CTE},
chunks AS (
    SELECT run_id, chunk,
        sum(if(stage = 'COUNTRIES', value, 0))::BIGINT AS country_pages,
        sum(if(stage = 'CITIES', value, 0))::BIGINT AS city_pages,
        sum(if(stage = 'HOTELS', value, 0))::BIGINT AS hotel_pages,
        min(ts) AS started_at, max(ts) AS ended_at,
        sum(value) * 6e7 / nullif(epoch_us(max(ts)) - epoch_us(min(ts)), 0) AS pages_per_minute
    FROM chunked GROUP BY run_id, chunk)
SELECT *, sum(hotel_pages) OVER (PARTITION BY run_id ORDER BY chunk)::BIGINT AS hotel_pages_so_far
FROM chunks"""

ACTIVITY_STALLS = f"""WITH {_POINTS_CTE}
SELECT run_id, lag(ts) OVER run AS stalled_at, ts AS resumed_at,
    (epoch_us(ts) - lag(epoch_us(ts)) OVER run) / 1e6 AS seconds,
    lag(metric) OVER run AS metric_before, metric AS metric_after
FROM points WINDOW run AS (PARTITION BY run_id ORDER BY ts, point_id) QUALIFY seconds > 300"""

RECONCILE_RUNS = f"""WITH {_POINTS_CTE},
runs AS (SELECT run_id FROM points UNION SELECT run_id FROM hotel_docs),
logs AS (
    SELECT run_id, coalesce(sum(value), 0)::BIGINT AS logged, count(DISTINCT chunk) AS chunks_logged
    FROM runs LEFT JOIN (FROM chunked WHERE stage = 'HOTELS') USING (run_id) GROUP BY run_id),
stores AS (
    SELECT run_id, count(doc_id) AS stored,
        count(*) FILTER (url = '#' AND hotel_clean IS DISTINCT FROM -4) AS unfetched
    FROM runs LEFT JOIN hotel_docs USING (run_id) GROUP BY run_id)
SELECT *, logged - stored + unfetched AS unexplained,
    CASE WHEN stored = 0 THEN 'nothing_stored' WHEN unexplained = 0 THEN 'balanced'
        ELSE 'differs' END AS verdict
FROM logs JOIN stores USING (run_id)"""
