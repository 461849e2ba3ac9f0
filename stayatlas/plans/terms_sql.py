"""DuckDB SQL expressions and common table expressions (CTEs) shared by several jobs.

The SQL modules favor readability over scalability.
"""

from stayatlas.schemas import FIELD_TYPES, FIELDS, FLOAT, SEARCHED_FIELDS, STRING

ALL_FIELDS = ", ".join(FIELDS)
NOT_PLACEHOLDER = "url IS DISTINCT FROM '#'"
HAS_LOCATION = f"""coalesce({NOT_PLACEHOLDER} AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND latitude <> -1 AND longitude <> -1, false)"""
PRICE_DOLLARS = r"""CASE WHEN regexp_full_match(price, 'From \$([0-9]{1,9}|[0-9]{1,3}(,[0-9]{3}){1,2})')
    THEN replace(substr(price, 7), ',', '')::BIGINT END"""
CHUNK_METRIC_PATTERN = "'(COUNTRIES|CITIES|HOTELS)_chunk([0-9]{1,9})'"


def rating_or_null(column: str) -> str:
    return f"CASE WHEN {column} BETWEEN 0 AND 10 THEN {column} END"


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\pL\pN_]+')"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def is_valid_position(latitude: str, longitude: str, height: str) -> str:
    return f"abs({latitude}) <= 90 AND abs({longitude}) <= 180 AND isfinite({height})"


def position(
    latitude: str = "latitude", longitude: str = "longitude", height: str = "0"
) -> str:
    """Return SQL that converts WGS 84 coordinates to a geocentric (ECEF) ``[x, y, z]`` list."""
    lat_rad = f"radians({latitude}::DOUBLE)"
    lon_rad = f"radians({longitude}::DOUBLE)"
    a, b = "6378137e0", "6356752.314245179e0"
    scale = f"sqrt(pow({a} * cos({lat_rad}), 2) + pow({b} * sin({lat_rad}), 2))"
    axis_distance = f"({a} * {a} / {scale} + {height}) * cos({lat_rad})"
    return f"""[{axis_distance} * cos({lon_rad}), {axis_distance} * sin({lon_rad}),
        ({b} * {b} / {scale} + {height}) * sin({lat_rad})]"""


HOTELS = f"""hotels AS (
    SELECT *, {PRICE_DOLLARS} AS dollars, {rating_or_null("rate")} AS known_rate, {HAS_LOCATION} AS located
    FROM hotel_docs WHERE url <> '#'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY stored_at DESC, doc_id DESC) = 1)"""

LOCATED_HOTELS_CTE = (
    f"{HOTELS}, placed AS (SELECT *, {position()} AS xyz FROM hotels WHERE located)"
)

SEARCHED_TEXT = f"concat_ws(' ', {', '.join(SEARCHED_FIELDS)})"
VOCABULARY_CTE = f"""vocabulary AS (
    SELECT term, count(DISTINCT doc_id) AS docs
    FROM (SELECT doc_id, unnest({tokens(SEARCHED_TEXT)}) AS term FROM hotel_docs) GROUP BY term)"""


def build_index_ctes(docs_table: str) -> str:
    """Build the inverted index CTEs ``<docs_table>_postings`` and ``<docs_table>_statistics``."""
    field_tokens = " UNION ALL ".join(
        f"SELECT '{field}' AS field, doc_id, {tokens(field)} AS words FROM {docs_table}"
        for field in SEARCHED_FIELDS
    )
    return f"""{docs_table}_postings AS (
        SELECT field, term, doc_id, count(*) AS tf, dl
        FROM (SELECT field, doc_id, len(words) AS dl, unnest(words) AS term FROM ({field_tokens}))
        GROUP BY ALL),
    {docs_table}_statistics AS (
        SELECT field, term, df, n_docs, avgdl, ln(1 + (n_docs - df + 0.5e0) / (df + 0.5e0)) AS idf
        FROM (SELECT field, term, count(*) AS df FROM {docs_table}_postings GROUP BY ALL)
        JOIN (SELECT field, count(*) AS n_docs, avg(dl) AS avgdl
              FROM (SELECT DISTINCT field, doc_id, dl FROM {docs_table}_postings) GROUP BY ALL)
        USING (field))"""


def build_ranking_ctes(docs_table: str, queries_table: str) -> str:
    """Build CTEs ending in ``<docs_table>_ranking``: all matches per ``text``, ranked by BM25."""
    return f"""{build_index_ctes(docs_table)},
    {docs_table}_shares AS (
        SELECT text, doc_id, field, term,
            idf * tf * 2.2e0 / (tf + 1.2e0 * (0.25e0 + 0.75e0 * dl / avgdl)) AS share
        FROM (SELECT text, unnest({tokens("text")}) AS term
              FROM (SELECT DISTINCT text FROM {queries_table}))
        JOIN {docs_table}_postings USING (term) JOIN {docs_table}_statistics USING (field, term)),
    {docs_table}_ranking AS (
        SELECT *, row_number() OVER (PARTITION BY text ORDER BY score DESC, doc_id)::INT AS rank
        FROM (SELECT text, doc_id, round(sum(share), 6) AS score
              FROM {docs_table}_shares GROUP BY ALL))"""


def _page_bound(key: str, default: int) -> str:
    value = f"try_cast(doc ->> '{key}' AS INT)"
    return f"""CASE WHEN json_type(doc, '$.{key}') IS NULL THEN {default}
        WHEN json_type(doc, '$.{key}') LIKE '%BIGINT' AND {value} BETWEEN 0 AND 10000
        THEN {value} END"""


SEARCHES_CTE = f"""requests AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.query.multi_match.query') = 'VARCHAR'
            THEN doc ->> '$.query.multi_match.query' END AS text,
        {_page_bound("from", 0)} AS page_from,
        {_page_bound("size", 50)} AS page_size
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM search_requests)),
searches AS (
    SELECT request_id, requested_at, visitor_id, text, page_from, page_size FROM requests
    WHERE method = 'POST' AND path = '/api/_search'
        AND text IS NOT NULL AND page_from IS NOT NULL AND page_size IS NOT NULL)"""


def _matches_field_type(field: str) -> str:
    json_type = f"coalesce(json_type(doc, '$.{field}'), 'NULL')"
    if FIELD_TYPES[field] == STRING:
        return f"{json_type} IN ('NULL', 'VARCHAR')"
    if FIELD_TYPES[field] == FLOAT:
        return f"{json_type} IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')"
    only_strings = f"list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.{field}[*]'))"
    return f"({json_type} = 'NULL' OR {json_type} = 'ARRAY' AND {only_strings})"


def _extract_field(field: str) -> str:
    sql_type = {STRING: "VARCHAR", FLOAT: "FLOAT"}.get(FIELD_TYPES[field])
    value = (
        f"try_cast(doc ->> '{field}' AS {sql_type})"
        if sql_type
        else f"doc ->> '$.{field}[*]'"
    )
    is_present = f"verdict = 'ok' AND json_type(doc, '$.{field}') <> 'NULL'"
    return f"CASE WHEN {is_present} THEN {value} END AS {field}"


VALIDATED_LINES_CTE = f"""judged_lines AS (
    SELECT line_id, sent_at, verdict, {", ".join(map(_extract_field, FIELDS))}
    FROM (SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN {" AND ".join(map(_matches_field_type, FIELDS))} THEN 'ok' ELSE 'wrong_type' END AS verdict
          FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM doc_lines)))"""


def build_sessions_cte(table: str, partition_key: str, gap_seconds: int) -> str:
    """Build the ``sessions`` CTE, which sessionizes searches per key by inactivity gap."""
    return f"""sessions AS (
        SELECT *, count_if(opens)
            OVER (PARTITION BY {partition_key} ORDER BY requested_at, request_id) AS session
        FROM (SELECT *, coalesce(epoch_us(requested_at) - lag(epoch_us(requested_at))
                OVER (PARTITION BY {partition_key} ORDER BY requested_at, request_id)
                > {gap_seconds * 1_000_000}, true) AS opens FROM {table}))"""
