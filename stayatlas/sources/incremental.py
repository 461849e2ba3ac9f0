"""A table for frequent small batches, whose write cost scales with batch size, not table size."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame

from stayatlas.sources.table import Table, Workspace

MergeFunction = Callable[[DataFrame], DataFrame]


class IncrementalTable(Table):
    """A merge-on-read table that stores each batch as a segment and combines them with ``merge``.

    ``merge`` must preserve the columns and be independent of row batching and order, e.g. "latest
    per key" (which makes `add` an upsert) or "sum per key". Once ``fan_in`` segments accumulate in
    a tier, they are compacted into one, so the segment count grows logarithmically.
    ``divide`` repartitions their rows before compaction, for a ``merge`` that does not shuffle.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        merge: MergeFunction = lambda df: df,
        fan_in: int = 16,
        divide: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(workspace.spark, workspace.path(name))
        self._merge = merge
        self._fan_in = fan_in
        self._divide = divide

    def add(self, df: DataFrame, label: str) -> DataFrame:
        """Append a batch and return its stored rows. Replaying the latest batch is a no-op."""
        self.append(self._merge(df), label)
        self._compact()
        return self.read(label)

    def restart_with(self, df: DataFrame) -> DataFrame:
        """Overwrite all earlier batches with this one and return its stored rows."""
        return self.replace(self._merge(df), "base").read()

    def current(self) -> DataFrame:
        df = self.read()
        return self._merge(df) if len(self.segments()) > 1 else df

    def _compact(self) -> None:
        for tier in count():
            segments = self.segments()
            # Exclude the latest batch: its label is needed to detect a replay.
            to_compact = [
                label
                for label in list(segments)[:-1]
                if _compaction_tier(label) == tier
            ]
            if len(to_compact) < self._fan_in:
                return
            staging_dir = self.stage(self._merge(self._divide(self.read(*to_compact))))
            remaining = {
                label: path
                for label, path in segments.items()
                if label not in to_compact
            }
            self.commit({f"tier {tier + 1} {staging_dir}": staging_dir, **remaining})


def _compaction_tier(label: str) -> int | None:
    """Return how many times a segment's rows have been compacted.

    Returns None for the base segment, which is too large to compact inline.
    """
    if label == "base":
        return None
    return int(label.split()[1]) if label.startswith("tier ") else 0
