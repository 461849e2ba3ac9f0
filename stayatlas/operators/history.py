"""Hotel version history, change detection and data quality reports for the doc store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.numbers import sum_if
from stayatlas.functions.record import (
    dollars,
    has_real_url,
    has_valid_coordinates,
    is_picture,
    is_placeholder,
    known,
    page_status,
    review_status,
)
from stayatlas.operators.joins import collect_if_small
from stayatlas.operators.ordered import OrderedGroups, after, before
from stayatlas.operators.records import STORE_ORDER
from stayatlas.schemas import ABSENT, FETCH_FAILED, FIELDS, OK, PARSE_FAILED, SCORES

_TRACKED_COLUMNS = ("name", "rate", "price")
_MAX_RUNS = 100_000


def get_run_fingerprints(docs: DataFrame) -> dict[int, str]:
    """Return a fingerprint of the doc IDs stored by each run, in ascending run ID order."""
    fingerprint = F.concat_ws(" ", F.count("*"), F.hex(F.bit_xor(F.xxhash64("doc_id"))))
    runs = collect_if_small(docs.groupBy("run_id").agg(fingerprint), _MAX_RUNS)
    if runs is None:
        raise ValueError(f"a store holds at most {_MAX_RUNS} runs")
    return dict(sorted(zip(*runs.to_pydict().values())))


def versions(docs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per URL, starting a version when name, rate or price changes."""
    states = docs.where(has_real_url()).select(
        "url", *STORE_ORDER, F.struct(*_TRACKED_COLUMNS).alias("state")
    )
    timeline = OrderedGroups.of(states, ["url"], STORE_ORDER)
    version_starts = timeline.with_running(
        previous=timeline.previous("state"),
        later_docs=after(F.sum, F.lit(1).cast("long")),
    ).where(~F.col("state").eqNullSafe(F.col("previous.state")))
    remaining = F.coalesce("later_docs", F.lit(0)) + 1
    numbered_versions = version_starts.with_running(
        earlier_versions=before(F.sum, F.lit(1).cast("long")),
        following=after(F.min, F.struct(*STORE_ORDER, remaining.alias("remaining"))),
    )
    return numbered_versions.rows.select(
        "url",
        (F.coalesce("earlier_versions", F.lit(0)) + 1).cast("int").alias("version"),
        "state.*",
        F.col("stored_at").alias("valid_from"),
        F.col("following.stored_at").alias("valid_to"),
        (remaining - F.coalesce("following.remaining", F.lit(0))).alias("docs"),
    )


def diff_consecutive_runs(docs: DataFrame) -> DataFrame:
    """Return the URLs that each run added, removed or changed relative to the previous run.

    Each doc joins up to two comparisons, as the new side and as the old side, so a single
    aggregation can select and pair the latest doc from each side.
    """
    run_ids = list(get_run_fingerprints(docs))
    run_pairs = F.arrays_zip(
        *(F.lit(ids).cast("array<long>") for ids in (run_ids[1:], run_ids[:-1]))
    )
    comparisons = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(F.inline(run_pairs).alias("run_id", "previous_run_id"))
        .withColumn("stored_by", F.explode(F.array("run_id", "previous_run_id")))
    )
    stored_docs = docs.withColumnRenamed("run_id", "stored_by")
    combined_docs = stored_docs.join(F.broadcast(comparisons), "stored_by")
    is_new = F.col("stored_by") == F.col("run_id")
    return _detect_changes(combined_docs, ["run_id", "url", "previous_run_id"], is_new)


def diff_against_store(docs: DataFrame, records: DataFrame) -> DataFrame:
    """Diff ``records``, which must be unique by URL, against the stored hotels."""
    combined_docs = docs.unionByName(records, allowMissingColumns=True)
    return _detect_changes(combined_docs, ["url"], is_new=F.isnull("doc_id"))


def _detect_changes(
    combined_docs: DataFrame, keys: list[str], is_new: Column
) -> DataFrame:
    """Classify the ``change`` between each key's latest old and new docs; omit unchanged keys."""
    valid_docs = combined_docs.where(has_real_url())
    normalized = valid_docs.withColumn(
        "pictures", F.sort_array(F.array_distinct("pictures"))
    )

    def latest_where(condition: Column) -> Column:
        return F.max_by(F.struct(*FIELDS), F.when(condition, F.struct(*STORE_ORDER)))

    paired = normalized.groupBy(*keys).agg(
        latest_where(~is_new).alias("old"), latest_where(is_new).alias("new")
    )
    old, new = F.col("old"), F.col("new")
    changed_fields = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in sorted(FIELDS)
    )
    change = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return paired.where(~old.eqNullSafe(new)).select(
        *keys,
        change.alias("change"),
        F.when(change == "changed", F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    )


def last_good_scores(docs: DataFrame) -> DataFrame:
    """Return each hotel's seven scores from the latest doc for its URL that has any score."""
    doc_scores = docs.where(has_real_url()).select(
        "url", *STORE_ORDER, *map(known, SCORES)
    )
    source = F.when(F.coalesce(*SCORES).isNotNull(), F.struct(*STORE_ORDER, *SCORES))
    hotels = doc_scores.groupBy("url").agg(
        F.max(F.struct(*STORE_ORDER)).alias("latest"), F.max(source).alias("source")
    )
    return hotels.select(
        "url",
        "latest.doc_id",
        F.col("source.doc_id").alias("source_doc_id"),
        F.col("source.stored_at").alias("scored_at"),
        (F.col("source.doc_id") != F.col("latest.doc_id"))
        .eqNullSafe(True)
        .alias("repaired"),
        *(f"source.{score}" for score in SCORES),
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """Count failures, duplicates, and missing or invalid values per run and country."""
    is_fetched = ~is_placeholder()
    is_unrated = known("rate").isNull()
    checks = {
        "docs": F.lit(True),
        "fetch_failed": page_status() == FETCH_FAILED,
        "parse_failed": page_status() == PARSE_FAILED,
        "no_url": F.isnull("url"),
        "repeats": has_real_url(),
        "unlocated": is_fetched & ~has_valid_coordinates(),
        "unrated": is_fetched & is_unrated,
        "stray_rate": is_fetched & is_unrated & (F.col("rate") != ABSENT),
        "reviews_failed": is_fetched & (review_status() != OK),
        "unpriced": is_fetched & dollars().isNull(),
        "no_pictures": is_fetched & ~F.exists("pictures", is_picture).eqNullSafe(True),
    }
    url_counts = docs.groupBy("run_id", "country", "url").agg(
        *(F.count_if(condition).alias(name) for name, condition in checks.items())
    )
    duplicate_count = F.greatest(F.col("repeats") - 1, F.lit(0))
    return (
        url_counts.withColumn("repeats", duplicate_count)
        .groupBy("run_id", "country")
        .agg(*(F.sum(name).alias(name) for name in checks))
    )


def rerun_report(store: DataFrame, run_id: int) -> DataFrame:
    """Report the docs added by ``run_id`` and the duplicates now in the store, per country."""
    url_counts = store.groupBy("country", "url").agg(
        F.count("*").alias("docs"), F.count_if(F.col("run_id") == run_id).alias("added")
    )
    doc_count = F.col("docs")
    added_count = F.col("added")
    is_real_url = has_real_url()
    return url_counts.groupBy("country").agg(
        F.sum(doc_count - added_count).alias("docs_before"),
        F.sum(added_count).alias("docs_added"),
        F.sum(doc_count).alias("docs_after"),
        sum_if(is_placeholder(), doc_count).alias("placeholders"),
        F.count_if(is_real_url).alias("real_urls"),
        F.count_if(is_real_url & (doc_count == added_count)).alias("new_urls"),
        sum_if(is_real_url, doc_count - 1).alias("repeats"),
    )
