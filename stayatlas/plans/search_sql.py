"""DuckDB SQL equivalents of the `stayatlas.plans.search` jobs, using their default arguments."""

from stayatlas.plans.publish_sql import RESULT_CARDS
from stayatlas.plans.terms_sql import (
    ALL_FIELDS,
    HOTELS,
    SEARCHED_TEXT,
    build_index_ctes,
    build_ranking_ctes,
    tokens,
)
from stayatlas.schemas import SEARCHED_FIELDS

BUILD_SEARCH_INDEX = f"WITH {build_index_ctes('hotel_docs')} FROM hotel_docs_postings"

TERM_STATISTICS = f"WITH {build_index_ctes('hotel_docs')} FROM hotel_docs_statistics"

UPDATE_SEARCH_INDEX = f"""WITH {HOTELS}, {build_index_ctes("hotels")}
SELECT field, term, count(*) AS df, sum(tf)::BIGINT AS occurrences, min(doc_id) AS least_doc_id
FROM hotels_postings GROUP BY field, term"""

PURGE_SEARCH_INDEX = f"""WITH {HOTELS}, {build_index_ctes("hotels")}
SELECT field, count(*) AS postings, count(DISTINCT doc_id) AS docs
FROM hotels_postings GROUP BY field"""

SEARCH_TOP_HOTELS = f"""
WITH asked AS (SELECT 'quiet spa Port Averlo' AS text), {build_ranking_ctes("hotel_docs", "asked")}
SELECT rank, score, doc_id, {ALL_FIELDS}
FROM hotel_docs_ranking JOIN hotel_docs USING (doc_id) WHERE rank <= 50"""

_FIELD_SCORES = ", ".join(
    f"sum(if(field = '{field}', share, 0)) AS {field}_score"
    for field in SEARCHED_FIELDS
)
SCORE_MATCHES = f"""
WITH asked AS (SELECT 'Belmovra garden Inn, garden Averlo' AS text),
{build_ranking_ctes("hotel_docs", "asked")}
SELECT doc_id, round(sum(share), 6) AS score, {_FIELD_SCORES},
    count(DISTINCT term)::INT AS matched_terms
FROM hotel_docs_shares GROUP BY doc_id"""

SEARCH_BATCH = f"""WITH {build_ranking_ctes("hotel_docs", "saved_queries")}
SELECT query_id, rank, doc_id, score
FROM saved_queries JOIN hotel_docs_ranking USING (text) WHERE rank <= 50"""

SEARCH_CARDS = f"FROM ({SEARCH_BATCH}) JOIN ({RESULT_CARDS}) USING (doc_id)"

SEARCH_DISTINCT_HOTELS = f"""
WITH {HOTELS}, {build_ranking_ctes("hotels", "saved_queries")}, {build_ranking_ctes("hotel_docs", "saved_queries")},
raw AS (
    SELECT text, url, min(rank) AS raw_rank
    FROM hotel_docs_ranking JOIN hotel_docs USING (doc_id) WHERE rank <= 50 GROUP BY text, url)
SELECT query_id, rank, doc_id, url, score, raw_rank
FROM saved_queries JOIN hotels_ranking USING (text) JOIN hotels USING (doc_id)
LEFT JOIN raw USING (text, url) WHERE rank <= 50"""

SEARCH_FACETS = f"""WITH {HOTELS}
SELECT query_id, country, count(*) AS hotels,
    count(*) FILTER (list_has_all(words, asked)) AS all_terms,
    avg(known_rate::DOUBLE) AS mean_rate, min(dollars) AS min_dollars
FROM (SELECT query_id, {tokens("text")} AS asked FROM saved_queries)
JOIN (SELECT *, {tokens(SEARCHED_TEXT)} AS words FROM hotels) ON list_has_any(words, asked)
GROUP BY query_id, country"""

PREFIX_SUGGESTIONS = f"""WITH {HOTELS},
terms AS (
    SELECT term, count(DISTINCT doc_id) AS hotels
    FROM (SELECT doc_id, unnest({tokens("concat_ws(' ', city, country, name)")}) AS term
          FROM hotels)
    GROUP BY term)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY hotels DESC, term)::INT AS rank,
    term, hotels
FROM (SELECT *, left(term, unnest(generate_series(1, least(length(term), 10)))) AS prefix
      FROM terms)
QUALIFY rank <= 5"""
