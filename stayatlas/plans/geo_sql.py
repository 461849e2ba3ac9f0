"""DuckDB SQL equivalents of the `stayatlas.plans.geo` jobs, using their default arguments."""

from stayatlas.plans.terms_sql import (
    HAS_LOCATION,
    LOCATED_HOTELS_CTE,
    NOT_PLACEHOLDER,
    position,
    build_ranking_ctes,
    tokens,
    is_valid_position,
)

_CAMERAS_CTE = f"""cameras AS (
    SELECT viewpoint_id, {position(height="height")} AS origin
    FROM viewpoints WHERE {is_valid_position("latitude", "longitude", "height")})"""

# Two points a kilometre apart differ by less than 0.01 degrees of latitude.
_NEARBY_CTE = """nearby AS (
    SELECT a.doc_id, b.doc_id AS other, list_distance(a.xyz, b.xyz) / 1000 AS km
    FROM placed a JOIN placed b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01)"""

_COMPONENTS_CTE = """reach(doc_id, member) AS (
    SELECT doc_id, doc_id FROM ties
    UNION SELECT other, member FROM reach JOIN ties USING (doc_id) WHERE member < other),
grouped AS (SELECT doc_id, min(member) AS least_id FROM reach GROUP BY doc_id)"""

GLOBE_POSITIONS = f"""
SELECT doc_id, xyz[1] AS x, xyz[2] AS y, xyz[3] AS z
FROM (SELECT doc_id, CASE WHEN {HAS_LOCATION} THEN {position()} END AS xyz
      FROM hotel_docs WHERE {NOT_PLACEHOLDER})"""

GLOBE_TILES = f"""WITH {LOCATED_HOTELS_CTE}
SELECT level::INT AS level,
    least(floor((longitude::DOUBLE + 180) / (180 / 2 ** level)), 2 ** (level + 1) - 1)::INT
        AS tile_x,
    least(floor((latitude::DOUBLE + 90) / (180 / 2 ** level)), 2 ** level - 1)::INT AS tile_y,
    count(*) AS hotels, avg(latitude::DOUBLE) AS latitude, avg(longitude::DOUBLE) AS longitude,
    first(doc_id ORDER BY known_rate DESC, doc_id) FILTER (known_rate IS NOT NULL) AS best_doc_id
FROM (SELECT *, unnest(range(11)) AS level FROM placed) GROUP BY 1, 2, 3"""

_CAMERA_COLUMNS = ("camera_latitude", "camera_longitude", "camera_height")
FLIGHT_DISTANCES = f"""
SELECT view_id, doc_id, CASE WHEN {HAS_LOCATION} AND {is_valid_position(*_CAMERA_COLUMNS)}
    THEN list_distance({position(*_CAMERA_COLUMNS)}, {position(height="700")}) / 1000 END AS distance_km
FROM (SELECT DISTINCT * FROM card_views) LEFT JOIN hotel_docs USING (doc_id)"""

BEST_HIT_LOCATION = f"""WITH {build_ranking_ctes("hotel_docs", "saved_queries")}
SELECT query_id, doc_id, latitude, longitude, xyz[1] AS x, xyz[2] AS y, xyz[3] AS z
FROM saved_queries JOIN hotel_docs_ranking USING (text)
JOIN (SELECT *, CASE WHEN {HAS_LOCATION} THEN {position(height="10320589")} END AS xyz FROM hotel_docs)
USING (doc_id) WHERE rank = 1"""

NEAREST_HOTELS = f"""WITH {LOCATED_HOTELS_CTE}, {_CAMERAS_CTE}
SELECT viewpoint_id, rank, doc_id, distance_km
FROM cameras, LATERAL (
    SELECT doc_id, round(list_distance(origin, xyz) / 1000, 6) AS distance_km,
        row_number() OVER (ORDER BY distance_km, doc_id)::INT AS rank FROM placed)
WHERE rank <= 10"""

SEARCH_NEAR_VIEWPOINTS = f"""WITH {LOCATED_HOTELS_CTE}, {_CAMERAS_CTE},
asked AS (SELECT 'spa pool garden' AS text), {build_ranking_ctes("hotels", "asked")}
SELECT viewpoint_id,
    row_number() OVER (PARTITION BY viewpoint_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score, list_distance(origin, xyz) / 1000 AS distance_km
FROM (SELECT doc_id, score, xyz FROM hotels_ranking JOIN placed USING (doc_id))
JOIN cameras ON list_distance(origin, xyz) <= 50000 QUALIFY rank <= 50"""

HOTEL_NEIGHBOURS = f"""WITH {LOCATED_HOTELS_CTE}, {_NEARBY_CTE},
around AS (
    SELECT nearby.doc_id, other, round(km, 6) AS km, dollars, known_rate
    FROM nearby JOIN placed ON other = placed.doc_id
    WHERE round(km, 6) <= 1 AND other <> nearby.doc_id)
SELECT doc_id, count(other) AS neighbours, first(other ORDER BY km, other) AS nearest_doc_id,
    min(km) AS nearest_km, avg(dollars) AS mean_dollars, avg(known_rate::DOUBLE) AS mean_rate
FROM (SELECT doc_id FROM placed) LEFT JOIN around USING (doc_id) GROUP BY doc_id"""

HOTEL_DISTRICTS = f"""WITH RECURSIVE {LOCATED_HOTELS_CTE}, {_NEARBY_CTE},
core AS (SELECT doc_id FROM nearby WHERE km <= 0.5 GROUP BY doc_id HAVING count(*) >= 5),
to_core AS (SELECT doc_id, other FROM nearby WHERE km <= 0.5 AND other IN (FROM core)),
ties AS (FROM to_core WHERE doc_id IN (FROM core)),
{_COMPONENTS_CTE},
districts AS (
    SELECT to_core.doc_id, min(least_id) AS district_id
    FROM to_core JOIN grouped ON other = grouped.doc_id GROUP BY ALL)
SELECT doc_id, CASE WHEN doc_id IN (FROM core) THEN 'core'
    WHEN district_id IS NULL THEN 'noise' ELSE 'border' END AS role, district_id
FROM placed LEFT JOIN districts USING (doc_id)"""

DUPLICATE_LISTINGS = f"""WITH RECURSIVE {LOCATED_HOTELS_CTE},
rare AS (
    FROM (SELECT DISTINCT doc_id, unnest(pictures) AS picture FROM hotels)
    WHERE picture NOT IN ('', '#') QUALIFY count(*) OVER (PARTITION BY picture) <= 5),
named AS (SELECT doc_id, xyz, {tokens("name")} AS words FROM placed),
ties(doc_id, other) AS (
    SELECT doc_id, doc_id FROM hotels
    UNION SELECT a.doc_id, b.doc_id FROM rare a JOIN rare b USING (picture)
    UNION SELECT a.doc_id, b.doc_id FROM named a JOIN named b USING (words)
    WHERE len(words) > 0 AND list_distance(a.xyz, b.xyz) <= 100),
{_COMPONENTS_CTE}
SELECT doc_id, url, least_id AS group_id, count(*) OVER (PARTITION BY least_id) AS group_size
FROM hotels JOIN grouped USING (doc_id)"""
