"""The hotel store: an append-only table of docs, committed one chunk at a time."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayatlas.schemas import DOC_TYPES, INT, build_schema
from stayatlas.sources.table import Workspace

_SCHEMA = build_schema(**DOC_TYPES, attempt=INT, chunk=INT)
_CHUNK_COMMIT_PATTERN = re.compile(
    r"run (?P<run>-?\d+) chunk (?P<chunk>\d+) attempt (?P<attempt>\d+)"
)


class HotelStore:
    """A workspace's ``hotel_docs`` table, with the ``chunk`` and ``attempt`` that wrote each doc.

    A single commit both publishes a chunk's rows and marks the chunk as finished, so data and
    progress are always consistent.
    """

    def __init__(self, workspace: Workspace):
        self._table = workspace.table("hotel_docs", _SCHEMA, partition_by=["chunk"])

    def read(self) -> DataFrame:
        return self._table.read()

    def clear(self) -> None:
        self._table.clear()

    def import_docs(self, docs: DataFrame) -> None:
        """Seed an empty store with docs from earlier runs, with null ``chunk`` and ``attempt``."""
        if not self._table.segments():
            null_columns = dict.fromkeys(("attempt", "chunk"), F.lit(None).cast("int"))
            self._table.append(
                docs.select(*DOC_TYPES).withColumns(null_columns), label="imported"
            )

    def finished_chunks(self, run_id: int) -> dict[int, int]:
        """Map each committed chunk of a run to the attempt that committed it."""
        matches = filter(
            None, map(_CHUNK_COMMIT_PATTERN.fullmatch, self._table.segments())
        )
        return {
            int(m["chunk"]): int(m["attempt"])
            for m in matches
            if int(m["run"]) == run_id
        }

    def next_run_id(self) -> int:
        """Return the ID of the latest incomplete run, or a new ID if there is none."""
        segments = self._table.segments()
        incomplete_runs = [
            run for run in self._runs() if f"run {run} complete" not in segments
        ]
        return max(incomplete_runs) if incomplete_runs else self.new_run_id()

    def new_run_id(self) -> int:
        """Return an ID greater than that of any existing run, including runs that wrote no docs."""
        return max(
            [self._table.first_free_id("run_id"), *(run + 1 for run in self._runs())]
        )

    def _runs(self) -> set[int]:
        matches = filter(
            None, map(_CHUNK_COMMIT_PATTERN.fullmatch, self._table.segments())
        )
        return {int(m["run"]) for m in matches}

    def finish_run(self, run_id: int) -> None:
        if (label := f"run {run_id} complete") not in (
            segments := self._table.segments()
        ):
            self._table.commit({**segments, label: None})

    def remove(self, doc_ids: DataFrame) -> None:
        """Delete docs by rewriting the store in one commit, preserving chunk completion markers."""
        segments = dict.fromkeys(self._table.segments())
        staging_dir = self._table.stage(
            self.read().join(doc_ids, "doc_id", "left_anti")
        )
        label_by_chunk = {
            (match := _CHUNK_COMMIT_PATTERN.fullmatch(label))
            and int(match["chunk"]): label
            for label, segment_dir in self._table.segments().items()
            if segment_dir
        }
        rewritten = {
            label: self._table.staged_partition(staging_dir, chunk)
            for chunk, label in label_by_chunk.items()
        }
        self._table.commit(segments | rewritten)

    def stage(self, records: DataFrame, run_id: int, attempt: int) -> str:
        """Stage sentinel-encoded records with new doc IDs, not visible until `finish_chunk`."""
        metadata_columns = {
            "doc_id": self._table.new_ids("doc_id"),
            "run_id": F.lit(run_id).cast("long"),
            "stored_at": F.current_timestamp(),
            "attempt": F.lit(attempt),
        }
        return self._table.stage(records.withColumns(metadata_columns))

    def finish_chunk(
        self,
        staging_dir: str,
        run_id: int,
        attempt: int,
        chunk: int,
        replace: bool = False,
    ) -> None:
        """Commit one chunk of a staged write, appending to or replacing its existing rows."""
        segments = self._table.segments()
        if replace:
            for match in filter(
                None, map(_CHUNK_COMMIT_PATTERN.fullmatch, list(segments))
            ):
                if int(match["chunk"]) == chunk:
                    segments[match.string] = None
        label = f"run {run_id} chunk {chunk} attempt {attempt}"
        self._table.commit(
            {**segments, label: self._table.staged_partition(staging_dir, chunk)}
        )
