"""A hotel table keyed by URL, with a full-text index kept in sync."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayatlas.concurrency import together
from stayatlas.operators.ranking import PAGE_SIZE, Queries, search_records
from stayatlas.operators.records import upsert_by_url
from stayatlas.schemas import FIELD_TYPES, FIELDS, SEARCHED_FIELDS, STRING, build_schema
from stayatlas.sources.index_store import IndexStore
from stayatlas.sources.table import Workspace


class SearchableHotels:
    """Records each merge in a write-ahead log before applying it to ``table`` and ``index``.

    Both updates are idempotent, so the next call completes an interrupted merge.
    """

    def __init__(self, workspace: Workspace):
        self.table = workspace.table(
            "searchable_hotels", build_schema(**FIELD_TYPES, action=STRING)
        )
        self.index = IndexStore(workspace)
        self._merges = workspace.table("hotel_merges")

    def is_started(self) -> bool:
        return bool(self._merges.segments())

    def merge(self, records: DataFrame) -> None:
        """Upsert records by URL. Each input record must have a unique, real URL.

        Records whose searched fields are unchanged are not reindexed.
        """
        self._apply_last_merge()
        content_hash = F.sha2(F.to_json(F.struct("url", *SEARCHED_FIELDS)), 256).alias(
            "wording"
        )
        indexed = self.table.read().select(
            content_hash, F.lit(True).alias("was_indexed")
        )
        records = (
            records.select(*FIELDS, content_hash)
            .join(indexed, "wording", "left")
            .drop("wording")
        )
        # Use a constant timestamp so that the index orders versions by doc_id alone.
        epoch = F.timestamp_seconds(F.lit(0))
        version_columns = {"doc_id": self._merges.new_ids("doc_id"), "stored_at": epoch}
        self._merges.append(
            records.fillna({"was_indexed": False}).withColumns(version_columns)
        )
        self._apply_last_merge()

    def search(self, queries: Queries, size: int = PAGE_SIZE) -> DataFrame:
        """Return the current top hotels per query (query_id, url, rank, score), breaking ties by URL."""
        self._apply_last_merge()
        urls = self._merges.read().select("doc_id", "url")
        hits = search_records(self.index.read(), queries, urls, ["url"], size)
        return hits.select("query_id", "url", "rank", "score")

    def _apply_last_merge(self) -> None:
        if not self.is_started():
            return
        label = list(self._merges.segments())[-1]
        changes = self._merges.read(label)

        def update_table() -> None:
            if label not in self.table.segments():
                self.table.replace(upsert_by_url(self.table.read(), changes), label)

        docs_to_index = changes.where("NOT was_indexed")
        together(
            changes.sparkSession,
            update_table,
            lambda: self.index.upsert(docs_to_index, label),
        )
