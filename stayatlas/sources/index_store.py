"""A persisted full-text index that supports full rebuilds and incremental updates."""

from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.concurrency import together
from stayatlas.functions.record import has_real_url
from stayatlas.operators.groups import latest
from stayatlas.operators.index import SearchIndex, build_postings, field_totals
from stayatlas.operators.joins import look_up
from stayatlas.operators.records import STORE_ORDER
from stayatlas.schemas import LONG, SEARCHED_FIELDS, STRING, TIMESTAMP, build_schema
from stayatlas.sources.incremental import IncrementalTable
from stayatlas.sources.scratch import materialize
from stayatlas.sources.table import Workspace

# Per-task targets, by posting count or source text size, that keep a sort to about 200 MB.
_POSTINGS_PER_TASK = 1_200_000
_TEXT_BYTES_PER_TASK = 8 << 20
_PURGE_MARKER = "purged up to here"
_VERSIONS_SCHEMA = build_schema(
    url=STRING,
    stored_at=TIMESTAMP,
    doc_id=LONG,
    replaced_id=LONG,
    **dict.fromkeys(SEARCHED_FIELDS, STRING),
)


def _sort_by_term(postings: DataFrame) -> DataFrame:
    """Sort by term for page skipping, staying partitioned by doc to avoid skew from common terms."""
    return postings.sortWithinPartitions("term")


def _repartition_by_doc(rows: DataFrame, size: Column, max_size: int) -> DataFrame:
    """Repartition by ``doc_id`` if the total ``size`` of any partition exceeds ``max_size``."""
    partition_sizes = rows.groupBy(F.spark_partition_id()).agg(
        F.sum(size).alias("size")
    )
    largest, total = partition_sizes.agg(F.max("size"), F.sum("size")).first()
    if (largest or 0) <= max_size:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(total // max_size + 1, cores), "doc_id")


def _repartition_postings(postings: DataFrame) -> DataFrame:
    return _repartition_by_doc(postings, F.lit(1), _POSTINGS_PER_TASK)


def _build_partitioned_postings(docs: DataFrame) -> DataFrame:
    """Build postings in partitions small enough to sort.

    Repartitions the docs first, since they have far fewer rows to shuffle than the postings.
    """
    text_bytes = F.octet_length(F.concat_ws(" ", *SEARCHED_FIELDS))
    partitioned_docs = _repartition_by_doc(docs, text_bytes, _TEXT_BYTES_PER_TASK)
    return build_postings(partitioned_docs, keep=["stored_at"])


def _aggregate_term_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("field", "term").agg(
        F.sum("df").alias("df"),
        F.sum("occurrences").alias("occurrences"),
        F.min("first_stored_at").alias("first_stored_at"),
    )


def _aggregate_field_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("field").agg(
        *(F.sum(name).alias(name) for name in ("n_docs", "tokens"))
    )


def _compute_term_deltas(postings: DataFrame) -> DataFrame:
    """Convert postings to term statistic deltas. A negative ``tf`` subtracts the posting."""
    return postings.select(
        "field",
        "term",
        F.signum("tf").cast("long").alias("df"),
        F.col("tf").alias("occurrences"),
        F.col("stored_at").alias("first_stored_at"),
    )


class IndexStore:
    """Stores postings and statistics in a workspace. Retry an interrupted call to complete it."""

    def __init__(self, workspace: Workspace):
        self._postings = IncrementalTable(
            workspace, "index/postings", _sort_by_term, divide=_repartition_postings
        )
        self._terms = IncrementalTable(workspace, "index/terms", _aggregate_term_stats)
        self._fields = IncrementalTable(
            workspace, "index/fields", _aggregate_field_stats
        )
        self._versions = workspace.table("index/versions", _VERSIONS_SCHEMA)

    def read(self) -> SearchIndex:
        postings = self._postings.read()
        if batches := self._unpurged():
            superseded_ids = _get_replaced_ids(self._versions.read(*batches))
            postings = postings.join(superseded_ids, "doc_id", "left_anti")
        terms = self._terms.current()
        fields = self._fields.current()
        return SearchIndex(postings, terms.where("df > 0"), fields.where("n_docs > 0"))

    def read_or_build(self, docs: DataFrame) -> SearchIndex:
        """Read the stored index, first building it from ``docs`` if it is missing or incomplete."""
        is_complete = all(
            table.segments() for table in (self._postings, self._terms, self._fields)
        )
        return (self if is_complete else self.rebuild(docs)).read()

    def clear(self) -> None:
        for table in (self._postings, self._terms, self._fields, self._versions):
            table.clear()

    def rebuild(self, docs: DataFrame) -> "IndexStore":
        """Rebuild the index from ``docs``, replacing its existing contents."""
        postings = self._postings.restart_with(_build_partitioned_postings(docs))
        together(
            docs.sparkSession,
            lambda: self._terms.restart_with(_compute_term_deltas(postings)),
            lambda: self._fields.restart_with(field_totals(postings)),
        )
        self._versions.clear()
        return self

    def add(
        self, docs: DataFrame, label: str, stale_postings: DataFrame | None = None
    ) -> None:
        """Index a batch of new docs and subtract ``stale_postings`` from the statistics."""
        changes = self._postings.add(_build_partitioned_postings(docs), label)
        if stale_postings is not None:
            changes = changes.unionByName(stale_postings.withColumn("tf", -F.col("tf")))
        together(
            changes.sparkSession,
            lambda: self._terms.add(_compute_term_deltas(changes), label),
            lambda: self._fields.add(field_totals(changes), label),
        )

    def upsert(self, docs: DataFrame, label: str) -> None:
        """Upsert a batch of docs, keeping only the latest version of each real URL.

        Postings of superseded docs are filtered out on read until `purge` removes them.
        Statistics are adjusted from the superseded text, which avoids scanning existing postings.
        """
        if label in self._versions.segments():
            return
        if not self._versions.segments() and self._postings.segments().keys() - {label}:
            raise ValueError(
                "this index holds every doc of each url; clear it before upserting"
            )
        incoming = docs.where(has_real_url()).select(
            "url", *STORE_ORDER, *SEARCHED_FIELDS
        )
        incoming = materialize(latest(incoming, ["url"], STORE_ORDER))
        upserts = incoming.withColumn("replaced_id", F.lit(None).cast("long"))
        stale_postings = None
        if self._versions.segments():
            version = F.struct(*STORE_ORDER)
            existing = look_up(self._versions.read(), incoming, "url")
            upserts = materialize(
                incoming.join(
                    existing.groupBy("url").agg(F.max(version).alias("held")),
                    "url",
                    "left",
                )
                .where(F.col("held").isNull() | (version > F.col("held")))
                .select(*incoming.columns, F.col("held.doc_id").alias("replaced_id"))
            )
            superseded_docs = existing.join(
                _get_replaced_ids(upserts), "doc_id", "left_semi"
            )
            stale_postings = materialize(
                build_postings(superseded_docs, keep=["stored_at"])
            )
        self.add(upserts, label, stale_postings)
        # Commit versions last so that a retry computes the same upserts and stale postings.
        self._versions.append(upserts.sortWithinPartitions("url"), label)

    def purge(self) -> None:
        """Rewrite the postings table to remove superseded docs."""
        if self._unpurged():
            self._postings.restart_with(_repartition_postings(self.read().postings))
            batches = self._versions.segments()
            batches.pop(_PURGE_MARKER, None)
            self._versions.commit({**batches, _PURGE_MARKER: None})

    def _unpurged(self) -> list[str]:
        """Return the labels of batches upserted since the last purge."""
        return list(
            takewhile(
                lambda label: label != _PURGE_MARKER,
                reversed(self._versions.segments()),
            )
        )


def load_index(spark: SparkSession, index_dir: str | None) -> SearchIndex | None:
    """Load the index from an indexing job's output directory, or return None if none is given."""
    return IndexStore(Workspace(spark, index_dir)).read() if index_dir else None


def _get_replaced_ids(versions: DataFrame) -> DataFrame:
    return versions.select(F.col("replaced_id").alias("doc_id")).dropna()
