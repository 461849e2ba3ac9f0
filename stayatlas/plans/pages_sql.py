"""DuckDB SQL equivalents of the `stayatlas.plans.pages` jobs that do not parse HTML."""

from stayatlas.plans.terms_sql import utc_day

_ATTEMPTS_CTE = """tries AS (
    SELECT *,
        row_number() OVER (PARTITION BY stage, url ORDER BY fetched_at DESC, fetch_id DESC) AS age,
        CASE WHEN html IS NULL THEN 'no_answer'
            WHEN status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN html = '' THEN 'empty' ELSE 'ok' END AS outcome
    FROM (SELECT DISTINCT * FROM fetches))"""

PAGE_SNAPSHOT = f"""WITH {_ATTEMPTS_CTE}
SELECT stage, url, attempts, failures, fetch_id, fetched_at, status, length(html) AS html_chars
FROM (SELECT stage, url, count(*) AS attempts, count(*) - count(html) AS failures
      FROM tries GROUP BY ALL)
LEFT JOIN (SELECT * FROM tries WHERE html IS NOT NULL
           QUALIFY age = min(age) OVER (PARTITION BY stage, url)) USING (stage, url)"""

FETCH_FAILURE_REPORT = f"""WITH {_ATTEMPTS_CTE}
SELECT day, stage, outcome, count(*) AS fetches, count(DISTINCT url) AS urls,
    count(*) / sum(count(*)) OVER (PARTITION BY day, stage) AS share,
    avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms
FROM (SELECT *, {utc_day("fetched_at")} AS day FROM tries) GROUP BY day, stage, outcome"""

RETRY_FRONTIER = f"""WITH {_ATTEMPTS_CTE}
SELECT stage, url,
    coalesce(min(age) FILTER (outcome = 'ok') OVER page - 1, count(*) OVER page) AS failures,
    max(fetched_at) FILTER (outcome = 'ok') OVER page AS last_good_at,
    fetched_at AS last_tried_at, status AS last_status, error AS last_error
FROM tries WINDOW page AS (PARTITION BY stage, url) QUALIFY age = 1 AND outcome <> 'ok'"""
