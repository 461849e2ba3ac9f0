"""Test the results and query plans of operators that distribute skewed keys across tasks."""

from collections import defaultdict
from itertools import pairwise
from random import Random
from statistics import median

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayatlas.operators.co_opening import top_co_opened_hotels
from stayatlas.operators.crawl_reports import partition_sizes, rebalance
from stayatlas.operators.groups import latest, top_k
from stayatlas.operators.joins import collect_if_small, look_up, skew_join
from stayatlas.operators.ordered import OrderedGroups, after, before, exact_medians
from stayatlas.operators.sessions import events_to_spans, merge_spans, sessionize
from stayatlas.plans.traffic_sql import ALSO_OPENED_HOTELS
from tests.support.compare import assert_same_rows, assert_same_table
from tests.support.tables import at, doc, make_input_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[dict]]:
    """Return rows grouped by key, including a null key and a hot key with about half the rows."""
    rng, rows_by_key = Random(3), defaultdict(list)
    for row_id in range(600):
        key = rng.choice(["hot", rng.choice([None, *"abcdefghijklmnop"])])
        value = rng.choice([None, rng.randint(0, 9), rng.randint(0, 999)])
        rows_by_key[key].append({"key": key, "id": row_id, "value": value})
    return rows_by_key


@pytest.fixture
def rows(spark, groups) -> DataFrame:
    return spark.createDataFrame(
        sum(groups.values(), []), "key string, id long, value long"
    )


def test_running_aggregates_carry_across_slices(rows, groups):
    ordered = OrderedGroups.of(rows, ["key"], ["id"])
    assert ordered.sliced.where("key = 'hot'").select("_slice").distinct().count() >= 4
    result = ordered.with_running(
        total=before(F.sum, F.col("value")),
        least=after(F.min, F.col("value")),
        prior=ordered.previous(),
    )
    expected = []
    for group in groups.values():
        for index, row in enumerate(group):
            preceding, following = (
                [other["value"] for other in frame if other["value"] is not None]
                for frame in (group[:index], group[index + 1 :])
            )
            prior = {"id": group[index - 1]["id"]} if index else None
            total = sum(preceding) if preceding else None
            minimum = min(following, default=None)
            expected.append(row | {"total": total, "least": minimum, "prior": prior})
    assert_same_rows(result.rows, expected)


def test_exact_medians(rows, groups):
    expected = [
        {"key": key, "median": float(median(values)), "count": len(values)}
        for key, group in groups.items()
        if (values := [row["value"] for row in group if row["value"] is not None])
    ]
    assert_same_rows(exact_medians(rows, ["key"], "value"), expected)


@pytest.mark.parametrize("constant", [True, False])
def test_top_k(rows, groups, constant):
    top_df = top_k(
        rows.fillna(0), ["key"], [F.desc("value")], "id", 7 if constant else F.lit(7)
    )
    expected = [
        row | {"rank": rank}
        for group in groups.values()
        for rank, row in enumerate(
            sorted(group, key=lambda r: -(r["value"] or 0))[:7], start=1
        )
    ]
    assert_same_rows(top_df.drop("value"), expected)


def test_top_k_and_latest_reduce_rows_before_shuffle(rows):
    assert "7, Partial" in get_final_plan(top_k(rows, ["key"], [], "id", 7))
    assert "partial_max_by" in get_final_plan(latest(rows, ["key"], ["id"]))


def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    counts_df = facts_df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(facts_df.join(counts_df, "key", "left"))
    assert "skew=true" in get_final_plan(skew_join(facts_df, counts_df, "key", "left"))


def test_skew_join_matches_keys_of_different_types(spark):
    assert (
        skew_join(
            spark.range(5).selectExpr("int(id) AS id"), spark.range(9), "id"
        ).count()
        == 5
    )


def test_rebalance_puts_each_key_in_its_workers_partition(rows):
    rebalanced_df = rebalance(rows, ["key", "id"], 6)
    assert rebalanced_df.where(F.col("worker") != F.spark_partition_id()).isEmpty()
    sizes = [row.rows for row in partition_sizes(rebalanced_df).collect()]
    assert sum(sizes) == 600 and max(sizes) < 150


def test_collect_if_small_respects_row_limit(rows):
    assert collect_if_small(rows, 599) is None
    assert collect_if_small(rows, 600).num_rows == 600


def test_sessions_merge_across_time_bucket_boundaries(spark):
    rng, times = Random(4), [0.0]
    for gaps in ([0, 1, 3], [0.5, 3, 3.000001, 40], [3], [2.9, 3100]):
        for _ in range(2500):
            times.append(round(times[-1] + rng.choice(gaps), 6))
    session_starts = [
        0,
        *(n + 1 for n, (a, b) in enumerate(pairwise(times)) if round(b - a, 6) > 3),
    ]
    expected = [
        {"first": start, "last": end - 1, "events": end - start}
        for start, end in pairwise([*session_starts, len(times)])
    ]
    events = spark.createDataFrame(
        [(1, at(t), n) for n, t in enumerate(times)], ["key", "at", "n"]
    )
    event = F.struct("at", "n")
    spans_by_parity = [
        events_to_spans(events.where(f"n % 2 = {parity}"), "key", event)
        for parity in (0, 1)
    ]
    partial_spans = merge_spans(spans_by_parity[0], "key", 3).union(
        merge_spans(spans_by_parity[1], "key", 3)
    )
    for spans in (
        sessionize(events, "key", event, 3),
        merge_spans(partial_spans, "key", 3),
    ):
        assert_same_rows(
            spans.selectExpr("first.n AS first", "last.n AS last", "events"), expected
        )


def test_co_open_counts_are_exact_for_requests_with_many_hotels(spark):
    rng = Random(5)
    docs = make_input_df(
        spark, "hotel_docs", [doc(n, url=f"u{n % 280}") for n in range(300)]
    )
    request_ids = [
        rng.choice([0, 0, 1, 2, rng.randrange(60), None]) for _ in range(1500)
    ]
    view_rows = [
        {"request_id": request_id, "doc_id": rng.randrange(310)}
        for request_id in request_ids
    ]
    views = make_input_df(spark, "card_views", view_rows)
    connection = duckdb.connect().register("hotel_docs", docs.toArrow())
    expected = connection.register("card_views", views.toArrow()).sql(
        ALSO_OPENED_HOTELS
    )
    assert_same_table(
        top_co_opened_hotels(views, docs, most_listed=5), expected.to_arrow_table()
    )


@pytest.mark.parametrize(
    ("keys", "pushed"), [(0, ""), (3, "In(key"), (500, "LessThanOrEqual(key")]
)
def test_look_up_pushes_down_filter_without_shuffle(spark, tmp_path, keys, pushed):
    table_path = str(tmp_path / "table")
    spark.range(3000).selectExpr("id", "nullif(id % 1000, 999) AS key").write.parquet(
        table_path
    )
    keys_df = spark.range(-1, 2 * keys).selectExpr("if(id < 0, NULL, id DIV 2) AS key")
    matched_df = look_up(spark.read.parquet(table_path), keys_df, "key")
    assert sorted(matched_df.collect()) == [
        (n, n % 1000) for n in range(3000) if n % 1000 < keys
    ]
    plan = get_final_plan(matched_df)
    assert "hashpartitioning" not in plan and pushed in plan
