"""Streaming jobs for the hotel store: ingest JSON lines and process newly appended docs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.functions.record import dollars, has_real_url
from stayatlas.operators.documents import validate_lines
from stayatlas.operators.groups import latest
from stayatlas.operators.joins import look_up
from stayatlas.operators.ordered import OrderedGroups
from stayatlas.operators.records import STORE_ORDER, compact
from stayatlas.schemas import FIELDS, OK, SEARCHED_FIELDS
from stayatlas.sources.incremental import IncrementalTable
from stayatlas.sources.index_store import IndexStore
from stayatlas.sources.inputs import read_input
from stayatlas.sources.scratch import materialize
from stayatlas.sources.table import Workspace
from stayatlas.streaming.base import StreamJob


class DocumentUpsert(StreamJob):
    """Keeps the latest version per URL across stored docs and JSON lines, preferring lines on ties."""

    table = "doc_lines"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self._hotels = IncrementalTable(
            workspace,
            "hotels",
            lambda df: latest(df, ["url"], ["updated_at", "line_id"]),
        )
        self.quarantine = IncrementalTable(workspace, "quarantine")

    def seed(self, docs: DataFrame) -> "DocumentUpsert":
        """Seed the hotel table from stored docs unless it is already initialized."""
        if not self._hotels.segments():
            version_exprs = ["stored_at AS updated_at", "bigint(NULL) AS line_id"]
            self._hotels.restart_with(compact(docs).selectExpr(*FIELDS, *version_exprs))
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_lines(stream)

    def apply(self, batch: DataFrame, label: str) -> None:
        lines = materialize(batch)
        status = F.col("verdict")
        reason = F.when(status == OK, "no_real_url").otherwise(status).alias("reason")
        rejected_lines = lines.where(~has_real_url()).select(
            "line_id", "sent_at", "body", reason
        )
        self.quarantine.add(rejected_lines, label)
        valid_lines = lines.where(has_real_url()).withColumnRenamed(
            "sent_at", "updated_at"
        )
        self._hotels.add(valid_lines.select(*FIELDS, "updated_at", "line_id"), label)

    def result(self) -> DataFrame:
        return self._hotels.current()


class DocumentIndexer(StreamJob):
    """Maintains a full-text ``index`` of all ingested docs and returns its statistics."""

    table = "hotel_docs"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.index = IndexStore(workspace)

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.select("doc_id", "stored_at", *SEARCHED_FIELDS)

    def apply(self, batch: DataFrame, label: str) -> None:
        self.index.add(batch, label)

    def result(self) -> DataFrame:
        statistics = self.index.read().statistics()
        return statistics.select(
            "field", "term", "df", "first_stored_at", "n_docs", "avgdl"
        )


class PriceChanges(StreamJob):
    """Detects price changes between consecutive priced docs for each URL.

    Late data can only give a doc a more recent predecessor, so the row with the latest predecessor
    is kept per doc. This corrects an earlier change, or retracts it if the prices now match.
    """

    table = "hotel_docs"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self._prices = IncrementalTable(
            workspace, "prices", lambda df: df.sortWithinPartitions("url")
        )
        self._steps = IncrementalTable(
            workspace, "steps", lambda df: latest(df, ["doc_id"], ["previous"])
        )

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.select("doc_id", "stored_at", "url", "price").dropna()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.where(has_real_url()).select("url", *STORE_ORDER, dollars()).dropna()
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        new_prices = self._prices.add(batch.withColumn("arrival", F.lit(label)), label)
        history = look_up(self._prices.read(), new_prices, "url")
        timeline = OrderedGroups.of(history, ["url"], STORE_ORDER)
        price_pairs = timeline.with_running(
            previous=timeline.previous("dollars", "arrival")
        ).rows
        is_affected = (F.col("arrival") == label) | (F.col("previous.arrival") == label)
        self._steps.add(
            price_pairs.where(is_affected & F.col("previous").isNotNull()), label
        )

    def result(self) -> DataFrame:
        old_price = F.col("previous.dollars")
        new_price = F.col("dollars")
        changes = self._steps.current().where(old_price != new_price)
        return changes.select(
            "doc_id",
            "url",
            "stored_at",
            old_price.alias("old_dollars"),
            new_price.alias("new_dollars"),
            (new_price - old_price).alias("difference"),
        )


def stream_document_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of JSON lines into the hotel table, quarantining invalid lines.

    All 19 fields come from the latest version per URL, so a late line never overwrites a newer one.
    ``line_id`` is null where the stored doc was not replaced.
    """
    job = DocumentUpsert(Workspace(spark, out_dir)).seed(
        read_input(spark, data_dir, "hotel_docs")
    )
    return job.backfill(data_dir)


def stream_index_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream docs into a full-text index, updating its ranking statistics incrementally.

    Returns the statistics per field and term, including when the term was first stored.
    """
    return DocumentIndexer(Workspace(spark, out_dir)).backfill(data_dir)


def stream_price_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream docs into a table of price changes, correcting it as late docs arrive.

    Returns one row per doc whose dollar price differs from the previous priced doc for its URL.
    """
    return PriceChanges(Workspace(spark, out_dir)).backfill(data_dir)
