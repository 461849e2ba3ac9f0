"""Test spatial operators on dense clusters, with blocks so small that most block pairs are pruned."""

from random import Random

import duckdb
import pytest

from stayatlas.operators import neighbourhoods
from stayatlas.operators.globe import located_hotels, nearest_hotels, positions
from stayatlas.operators.spots import SpatialBlocks
from stayatlas.plans import geo_sql
from tests.support.compare import assert_same_table
from tests.support.tables import doc, make_input_df

# Latitude, longitude, standard deviation in degrees and number of hotels.
DENSE_CLUSTERS = [
    (41.3, 23.7, 0.0, 60),
    (41.3, 23.7, 0.0006, 150),
    (41.3, 23.7, 0.012, 250),
    (-17.2, 180, 0.006, 60),
    (90, 0, 0.004, 30),
    (10, 10, 0.05, 50),
]


@pytest.fixture(scope="module")
def docs(spark):
    rng, coordinates = Random(6), []
    for latitude, longitude, stddev, num_hotels in DENSE_CLUSTERS:
        for _ in range(num_hotels):
            raw_longitude = rng.gauss(longitude, 99 if latitude == 90 else stddev)
            coordinates.append(
                (
                    min(rng.gauss(latitude, stddev), 90),
                    (raw_longitude + 180) % 360 - 180,
                )
            )
    rng.shuffle(coordinates)
    rows = [
        doc(
            doc_id,
            latitude=latitude,
            longitude=longitude,
            name=rng.choice(["Twin Inn", " twin INN ", "Inn Twin", None]),
            rate=rng.choice([None, -1, 6.5, 9.1]),
            price=rng.choice(["N/A", "From $0", f"From ${doc_id}"]),
        )
        for doc_id, (latitude, longitude) in enumerate(coordinates)
    ]
    return make_input_df(spark, "hotel_docs", rows)


@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        pytest.param(
            neighbourhoods.neighbours, geo_sql.HOTEL_NEIGHBOURS, id="neighbours"
        ),
        pytest.param(neighbourhoods.districts, geo_sql.HOTEL_DISTRICTS, id="districts"),
        pytest.param(
            neighbourhoods.duplicate_listings, geo_sql.DUPLICATE_LISTINGS, id="twins"
        ),
    ],
)
def test_matches_brute_force_reference(docs, as_if_large, operator, statement):
    connection = duckdb.connect().register("hotel_docs", docs.toArrow())
    assert_same_table(
        operator(docs, block_size=6), connection.sql(statement).to_arrow_table()
    )


def test_link_count_is_bounded_in_dense_clusters(docs):
    spots = (
        located_hotels(docs)
        .dropDuplicates(["position"])
        .withColumnRenamed("doc_id", "spot_id")
    )
    assert SpatialBlocks(spots, radius_km=2.0).links().count() < 5 * spots.count()


def test_positions_on_ecef_axes(spark):
    coordinates = [(0, 0), (0, 90), (90, 0), (-1, 0)]
    rows = [
        doc(n, latitude=lat, longitude=lon) for n, (lat, lon) in enumerate(coordinates)
    ]
    position_rows = sorted(
        positions(make_input_df(spark, "hotel_docs", rows)).collect()
    )
    actual = [value for row in position_rows for value in row[1:]]
    expected = [6378137, 0, 0, 0, 6378137, 0, 0, 0, 6356752.314, None, None, None]
    assert actual == pytest.approx(expected, abs=1e-3)


def test_distances_from_extreme_altitude_are_not_clipped(spark):
    hotel_df = make_input_df(spark, "hotel_docs", [doc(1, latitude=0, longitude=0)])
    viewpoint = {"viewpoint_id": 1, "latitude": 0, "longitude": 0, "height": 1e17}
    [nearest] = nearest_hotels(
        hotel_df, make_input_df(spark, "viewpoints", [viewpoint])
    ).collect()
    assert nearest.distance_km == pytest.approx(1e14)
