"""DuckDB SQL equivalents of the non-approximate jobs in `stayatlas.plans.traffic`."""

from stayatlas.plans.terms_sql import (
    HOTELS,
    SEARCHES_CTE,
    NOT_PLACEHOLDER,
    VOCABULARY_CTE,
    build_ranking_ctes,
    build_sessions_cte,
    tokens,
)

SCREEN_SEARCH_REQUESTS = f"""WITH {SEARCHES_CTE}
SELECT request_id,
    CASE WHEN method IN ('PUT', 'DELETE') THEN 'denied'
        WHEN method <> 'POST' OR path <> '/api/_search' THEN 'other'
        WHEN s.text IS NULL THEN 'malformed' ELSE 'search' END AS verdict,
    s.text AS search_text, s.page_from, s.page_size
FROM requests LEFT JOIN searches s USING (request_id)"""

SERVE_SEARCH_REQUESTS = f"""WITH {SEARCHES_CTE}, {build_ranking_ctes("hotel_docs", "searches")}
SELECT request_id, rank, doc_id, score, name, price
FROM searches JOIN hotel_docs_ranking USING (text) JOIN hotel_docs USING (doc_id)
WHERE rank BETWEEN page_from + 1 AND page_from + page_size AND {NOT_PLACEHOLDER}"""

OPEN_RATE_BY_RANK = f"""
SELECT rank, count(*) AS shown, count(seen) AS opened, count(seen) / count(*) AS open_rate
FROM ({SERVE_SEARCH_REQUESTS})
LEFT JOIN (SELECT DISTINCT request_id, doc_id, true AS seen FROM card_views)
USING (request_id, doc_id) GROUP BY rank"""

HOTEL_EXPOSURE = f"""WITH {HOTELS},
cards AS (
    SELECT url, rank, seen FROM ({SERVE_SEARCH_REQUESTS}) JOIN hotel_docs USING (doc_id)
    LEFT JOIN (SELECT DISTINCT request_id, doc_id, true AS seen FROM card_views)
    USING (request_id, doc_id))
SELECT url, doc_id, count(rank) AS shown, count(seen) AS opened, min(rank) AS best_rank
FROM hotels LEFT JOIN cards USING (url) GROUP BY url, doc_id"""

ALSO_OPENED_HOTELS = """
WITH opened AS (
    SELECT *, count(*) OVER (PARTITION BY url) AS requests
    FROM (SELECT DISTINCT request_id, url FROM card_views JOIN hotel_docs USING (doc_id)
          WHERE request_id IS NOT NULL AND url <> '#'))
SELECT url, row_number() OVER (PARTITION BY url ORDER BY together DESC, other_url)::INT AS rank,
    other_url, together, together / requests AS share
FROM (SELECT a.url, a.requests, b.url AS other_url, count(*) AS together
      FROM opened a JOIN opened b USING (request_id) WHERE a.url <> b.url GROUP BY ALL)
QUALIFY rank <= 5"""

SETTLED_SEARCHES = f"""WITH {SEARCHES_CTE},
typed AS (SELECT *, if(visitor_id IS NULL, request_id, NULL) AS alone FROM searches),
{build_sessions_cte("typed", "visitor_id, alone", 3)}
SELECT request_id, visitor_id, text AS search_text, min(requested_at) OVER burst AS started_at,
    requested_at AS ended_at, count(*) OVER burst AS keystrokes
FROM sessions WINDOW burst AS (PARTITION BY visitor_id, alone, session)
QUALIFY row_number() OVER (burst ORDER BY requested_at DESC, request_id DESC) = 1"""

ZERO_HIT_SEARCHES = f"""WITH {SEARCHES_CTE}, {VOCABULARY_CTE},
answered AS (
    SELECT request_id FROM (SELECT request_id, unnest({tokens("text")}) AS term FROM searches)
    JOIN vocabulary USING (term))
SELECT coalesce(array_to_string({tokens("text")}, ' '), '') AS phrase, count(*) AS searches,
    count(DISTINCT visitor_id) AS visitors, max(requested_at) AS last_at
FROM searches ANTI JOIN answered USING (request_id) GROUP BY phrase"""

_SEARCHED_TERMS_CTE = f"""searched AS (
    SELECT term, count(DISTINCT request_id) AS searches
    FROM (SELECT request_id, unnest({tokens("text")}) AS term FROM searches) GROUP BY term)"""

FREQUENT_SEARCH_TERMS = f"""WITH {SEARCHES_CTE}, {_SEARCHED_TERMS_CTE}
FROM searched WHERE 200 * searched.searches >= (SELECT count(*) FROM searches)"""

# DuckDB's built-in edit distance counts bytes, so match on single-character deletions instead.
SPELLING_SUGGESTIONS = f"""WITH {SEARCHES_CTE}, {_SEARCHED_TERMS_CTE}, {VOCABULARY_CTE},
missing AS (FROM searched ANTI JOIN vocabulary USING (term) WHERE length(term) >= 4),
shortened AS (
    SELECT term, place,
        if(place = 0, term, left(term, place - 1) || substr(term, place + 1)) AS rest
    FROM (SELECT term, unnest(generate_series(0, length(term))) AS place
          FROM (SELECT term FROM missing UNION SELECT term FROM vocabulary))),
candidates AS (
    SELECT a.term, b.term AS suggestion, docs AS suggestion_docs
    FROM shortened a JOIN (FROM shortened JOIN vocabulary USING (term)) b USING (rest)
    WHERE a.place = b.place OR a.place = 0 OR b.place = 0)
SELECT term AS token, searches, suggestion, suggestion_docs
FROM missing LEFT JOIN candidates USING (term)
QUALIFY row_number() OVER (PARTITION BY term ORDER BY suggestion_docs DESC, suggestion) = 1"""
