"""Resumable loading of a crawl into a workspace."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayatlas.concurrency import together
from stayatlas.operators.crawl_reports import chunk_report, log_activity, stage_counts
from stayatlas.operators.directory import Directory
from stayatlas.operators.extraction import extract_pages
from stayatlas.operators.records import encode_sentinels
from stayatlas.schemas import STAGES
from stayatlas.site_profile import SiteProfile
from stayatlas.sources.hotel_store import HotelStore
from stayatlas.sources.profiles import save_site_profile, load_site_profile
from stayatlas.sources.scratch import materialize_columns
from stayatlas.sources.table import Workspace

log = logging.getLogger(__name__)


class Loader:
    """Populates a workspace's hotel ``store`` and ``activity`` log from a fetch log.

    Each Spark job writes ``chunks_per_write`` chunks. Smaller batches lose less work when
    interrupted; larger ones make better use of a large cluster. The ``site`` profile is saved with
    the first records and can be omitted afterwards.
    """

    def __init__(
        self,
        workspace: Workspace,
        site: SiteProfile | None = None,
        chunks_per_write: int = 8,
    ):
        self.store = HotelStore(workspace)
        self.activity = workspace.table("activity_points")
        self._pages = workspace.table("extracted_pages", partition_by=["stage"])
        self._workspace = workspace
        self._chunks_per_write = chunks_per_write
        self._site = site or load_site_profile(workspace.spark, workspace.folder)

    def reset(self) -> None:
        """Clear the store, the activity log and all run state."""
        for table in (self.store, self.activity, self._pages):
            table.clear()

    def load(
        self, fetches: DataFrame, run_id: int, stop_at_chunk: int | None = None
    ) -> None:
        """Append the pending chunks of run ``run_id`` in order.

        A run's pages are extracted once and stored, so retries skip extraction and read the same
        pages. If ``stop_at_chunk`` is set, the load stops before committing that chunk.
        """
        save_site_profile(fetches.sparkSession, self._workspace.folder, self._site)
        label = f"run {run_id}"
        pages = self._pages.append(
            extract_pages(fetches, STAGES, self._site), label
        ).read(label)
        directory = Directory(pages, self._site).with_stored_links()
        together(
            fetches.sparkSession,
            lambda: self._save_chunks(directory, run_id, stop_at_chunk),
            lambda: self.log_activity(directory, run_id, label),
        )

    def _save_chunks(
        self, directory: Directory, run_id: int, stop_at_chunk: int | None
    ) -> None:
        committed = self.store.finished_chunks(run_id)
        attempt = 1 + max(committed.values(), default=0)
        link_counts = {row.chunk: row for row in stage_counts(directory).collect()}
        pending = sorted(link_counts.keys() - committed.keys())
        records = encode_sentinels(directory.records).where(
            F.col("chunk").isin(pending)
        )
        if len(pending) > self._chunks_per_write:
            records = materialize_columns(records, "chunk")
        for start in range(0, len(pending), self._chunks_per_write):
            batch = pending[start : start + self._chunks_per_write]
            staged = self.store.stage(
                records.where(F.col("chunk").isin(batch)), run_id, attempt
            )
            for chunk in batch:
                if chunk == stop_at_chunk:
                    log.info("run %d stopped before finishing chunk %d", run_id, chunk)
                    return
                self.store.finish_chunk(staged, run_id, attempt, chunk)
                log.info(
                    "saved chunk %d: %d countries, %d cities, %d hotels",
                    *link_counts[chunk],
                )
        self.store.finish_run(run_id)

    def redo(self, fetches: DataFrame, run_id: int, chunk: int) -> None:
        """Reprocess and overwrite one chunk, even if the result is empty. Others are unchanged."""
        save_site_profile(fetches.sparkSession, self._workspace.folder, self._site)
        directory = Directory.read_chunks(fetches, [chunk], self._site)
        self.log_activity(directory, run_id, f"run {run_id} chunk {chunk}")
        staged = self.store.stage(
            encode_sentinels(directory.records), run_id, attempt=1
        )
        self.store.finish_chunk(staged, run_id, attempt=1, chunk=chunk, replace=True)
        self.store.finish_run(run_id)

    def dry_run(self, fetches: DataFrame, run_id: int) -> DataFrame:
        """Evaluate every field of every record and log the activity, without storing records."""
        directory = Directory.read(fetches, self._site).with_stored_links()
        together(
            fetches.sparkSession,
            lambda: self.log_activity(directory, run_id, f"dry run {run_id}"),
            encode_sentinels(directory.records)
            .write.format("noop")
            .mode("append")
            .save,
        )
        return chunk_report(directory)

    def log_activity(self, directory: Directory, run_id: int, label: str) -> None:
        """Append a run's activity points, unless they are already logged under ``label``."""
        if label not in self.activity.segments():
            points = log_activity(directory).withColumn(
                "run_id", F.lit(run_id).cast("long")
            )
            point_id = self.activity.new_ids("point_id")
            self.activity.append(points.withColumn("point_id", point_id), label)
