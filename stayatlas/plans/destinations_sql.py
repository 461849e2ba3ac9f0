"""DuckDB SQL reference implementations of the non-approximate jobs in `stayatlas.plans.destinations`."""

from stayatlas.plans.terms_sql import HOTELS, LOCATED_HOTELS_CTE, position
from stayatlas.schemas import SCORES

DESTINATION_ROLLUP = f"""WITH {HOTELS}
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'world' END
        AS level,
    country, city, count(*) AS hotels, count(known_rate) AS rated, count(dollars) AS priced,
    avg(known_rate::DOUBLE) AS mean_rate, median(dollars::DOUBLE) AS median_dollars
FROM hotels GROUP BY ROLLUP (country, city)"""

TOP_HOTELS_PER_CITY = f"""WITH {HOTELS}
SELECT country, city, aspect,
    row_number() OVER (PARTITION BY country, city, aspect ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM hotels UNPIVOT (score FOR aspect IN (rate, {", ".join(SCORES)}))
WHERE country IS NOT NULL AND city IS NOT NULL AND score BETWEEN 0 AND 10 QUALIFY rank <= 3"""

BEST_VALUE_HOTELS = f"""WITH {HOTELS},
offers AS (
    FROM (SELECT doc_id, country, city, dollars, known_rate AS rate FROM hotels)
    WHERE COLUMNS(*) IS NOT NULL)
FROM offers a WHERE NOT EXISTS (
    FROM offers b WHERE a.country = b.country AND a.city = b.city
    AND b.dollars <= a.dollars AND b.rate >= a.rate
    AND (b.dollars < a.dollars OR b.rate > a.rate))"""

MISPLACED_HOTELS = f"""WITH {LOCATED_HOTELS_CTE},
cities AS (
    SELECT country, city, count(*) AS city_hotels,
        [median(xyz[1]), median(xyz[2]), median(xyz[3])] AS centre
    FROM placed GROUP BY country, city HAVING count(*) >= 3)
SELECT doc_id, country, city, city_hotels, list_distance(xyz, centre) / 1000 AS distance_km,
    abs(longitude) <= 90 AND list_distance({position("longitude", "latitude")}, centre) <= 100000
        AS swapped
FROM placed JOIN cities USING (country, city) WHERE distance_km > 100"""
