"""Parquet tables with atomic commits.

Each write is staged in its own directory. A small versioned commit file then maps labels to the
directories that make up the table. Uncommitted data is invisible to readers, and appending an
already committed label is a no-op, which makes retries idempotent. Files are never overwritten or
deleted. Each table supports a single writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayatlas.sources import files
from stayatlas.sources.scratch import new_scratch_path

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A table stored at ``path``. If ``schema`` is omitted, it is inferred from the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark, self.path = spark, path
        self._schema = schema
        self._partition_by = tuple(partition_by)
        self._version = 0
        self._segments: dict[str, str | None] = {}

    def segments(self) -> dict[str, str | None]:
        """Return the directory for each committed label. A label with no rows may map to None."""
        version, step = self._version, 1
        while step:
            if files.exists(self.spark, self._commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._version:
            commit = json.loads(files.read_text(self.spark, self._commit_file(version)))
            self._version, self._segments = version, commit["segments"]
            self._schema = StructType.fromJson(commit["schema"])
        return dict(self._segments)

    def read(self, *labels: str) -> DataFrame:
        """Read all committed rows, or only the segments with the given labels."""
        segments = self.segments()
        if self._schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.read_folders(
            [segments[label] for label in labels or segments if segments[label]]
        )

    def read_folders(self, directories: Sequence[str]) -> DataFrame:
        """Read the given data directories, whether or not they are committed."""
        if not directories:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self.spark.range(0).select(nulls).limit(0)
        reader = self.spark.read.schema(self._schema).option("basePath", self._data(""))
        return reader.parquet(*map(self._data, directories)).select(self._schema.names)

    def append(self, df: DataFrame, label: str | None = None) -> "Table":
        """Append ``df`` unless ``label`` is already committed."""
        segments = self.segments()
        if label not in segments:
            directory = self.stage(df)
            self.commit({**segments, label or directory: directory})
        return self

    def replace(self, df: DataFrame, label: str | None = None) -> "Table":
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self.segments()
        directory = self.stage(df)
        self.commit({label or directory: directory})
        return self

    def clear(self) -> None:
        if self.segments():
            self.commit({})

    def new_ids(self, column: str) -> Column:
        """Generate unique IDs for the next write, above the current maximum of ``column``."""
        return F.monotonically_increasing_id() + self.first_free_id(column)

    def first_free_id(self, column: str) -> int:
        max_id = self.read().agg(F.max(column)).first()[0] if self.segments() else None
        return (max_id or 0) + 1

    def stage(self, df: DataFrame) -> str:
        """Validate the schema and write ``df`` to a new directory, invisible until committed."""
        self._schema = self._schema or df.schema
        expected = {
            (field.name, field.dataType.simpleString()) for field in self._schema
        }
        if mismatches := expected.symmetric_difference(df.dtypes):
            raise ValueError(
                f"rows don't fit the schema of {self.path}: {sorted(mismatches)}"
            )
        directory = f"write=w{uuid.uuid4().hex}"
        df.write.partitionBy(*self._partition_by).parquet(self._data(directory))
        return directory

    def staged_partition(self, directory: str, value: int | None) -> str | None:
        """Return the staged partition directory for ``value``, or None if it has no rows."""
        partition_dir = f"{directory}/{self._partition_by[0]}={_NULL_PARTITION if value is None else value}"
        return (
            partition_dir
            if files.exists(self.spark, self._data(partition_dir))
            else None
        )

    def commit(self, segments: Mapping[str, str | None]) -> None:
        """Commit the next version. Fails if another writer committed since `segments` was called."""
        commit = {"schema": self._schema.jsonValue(), "segments": segments}
        files.create_text_atomically(
            self.spark, self._commit_file(self._version + 1), json.dumps(commit)
        )
        self._version, self._segments = self._version + 1, dict(segments)

    def _data(self, directory: str) -> str:
        return f"{self.path}/data/{directory}"

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"


class Workspace:
    """The root directory for a job's tables. Defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "job")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partition_by)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the named table's contents with ``df`` and read it back."""
        return self.table(name, partition_by=partition_by).replace(df).read()
