"""Exact deduplication using an extendible hash index on shared storage.

A text's hash prefix selects a directory slot, which points to a bucket: a key range stored in its
own file. An overfull bucket splits in two, and the directory doubles when a bucket's local depth
exceeds the global depth (Fagin et al., 1979). Each modified bucket is processed by a single task,
which resolves hash collisions by chaining and comparing texts byte for byte.

Texts are duplicates if they are identical after collapsing ASCII whitespace runs to one space.
"""

import json
import uuid
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayatlas.llm.arrays import rebatch_by_key
from stayatlas.llm.staging import Batches, map_batches, write_table
from stayatlas.llm.words import collapse_whitespace
from stayatlas.operators.groups import with_computed_columns
from stayatlas.operators.joins import skew_join
from stayatlas.sources import files
from stayatlas.sources.scratch import new_scratch_path

_ENTRY_SCHEMA = "key long, text_sha256 binary, text binary, keep_id long, group_size long, bytes long"
_ENTRY_OVERHEAD = 64
_KEY_BITS = 63
# Caps the size of the directory, which is broadcast. At this depth, buckets grow without splitting.
_MAX_DEPTH = 22


@dataclass(frozen=True)
class Directory:
    """Maps each slot to its bucket's local depth: the number of prefix bits its keys share."""

    local_depths: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket id for each slot, encoded as a 1 bit followed by the bucket's key prefix."""
        num_slots = len(self.local_depths)
        return np.arange(num_slots, 2 * num_slots) >> (self.depth - self.local_depths)

    def by_slot(self, sizes: np.ndarray) -> np.ndarray:
        """Sum ``sizes`` per slot. They must describe equal key ranges no wider than a slot."""
        return sizes.reshape(len(self.local_depths), -1).sum(axis=1)

    def split_overfull(self, sizes: np.ndarray, capacity: int) -> "Directory":
        """Split buckets until each fits ``capacity`` or covers a single key range of ``sizes``."""
        bucket_sizes = np.bincount(self.buckets, self.by_slot(sizes))[self.buckets]
        overfull = (bucket_sizes > capacity) & (1 << self.local_depths < len(sizes))
        if not overfull.any():
            return self
        depths = self.local_depths + overfull
        slot_depths = np.repeat(depths, 2) if depths.max() > self.depth else depths
        return Directory(slot_depths).split_overfull(sizes, capacity)


class TextIndex:
    """A persistent index of distinct document texts, stored in ``folder``.

    Each batch commits atomically: it writes new files for the modified buckets, then publishes a
    new directory version. ``rolls`` lists the batch manifests, which record the id and digest of
    every ingested row. Reducing ``key_bits`` only lengthens the collision chains.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        bucket_bytes: int = 32 << 20,
        key_bits: int = _KEY_BITS,
    ):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "text-index")
        self.bucket_bytes = bucket_bytes
        self.key_bits = key_bits
        self.version = next(
            n for n in count() if not files.exists(spark, self._path(n + 1))
        )
        metadata = {"local_depths": [0], "files": {}, "rolls": []}
        if self.version:
            metadata = json.loads(files.read_text(spark, self._path(self.version)))
        self.directory = Directory(np.array(metadata["local_depths"]))
        self.files = {int(bucket): path for bucket, path in metadata["files"].items()}
        self.rolls = metadata["rolls"]

    def entries(self) -> DataFrame:
        """Return one row per distinct text, with its minimum id and row count."""
        return self._read(self.files.values())

    def add(self, docs: DataFrame) -> DataFrame:
        """Index documents and return their duplicate groups, as in `find_exact_duplicates`.

        Groups include documents from earlier batches. Rows whose id and text were already ingested
        are not counted again, so it is safe to replay a batch or re-add a table that has grown.
        """
        incoming_df = self._as_entries(docs)
        manifest_name = f"roll-{uuid.uuid4().hex}"
        write_table(incoming_df.drop("text"), f"{self.folder}/{manifest_name}")
        manifest_df = self._read([manifest_name]).drop("text")
        self._insert(
            self._unseen(incoming_df), self._unseen(manifest_df), manifest_name
        )
        digests_df = manifest_df.select(F.col("keep_id").alias("doc_id"), "text_sha256")
        return skew_join(digests_df, self.entries(), "text_sha256").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("text_sha256")).alias("text_sha256"),
        )

    def _unseen(self, entries: DataFrame) -> DataFrame:
        """Filter out entries already recorded in the manifest of an earlier batch."""
        if not self.rolls:
            return entries
        join_key = F.struct("keep_id", "text_sha256").alias("member")
        seen_df = self._read(self.rolls).select(join_key).distinct()
        return skew_join(
            entries.select("*", join_key), seen_df, "member", "left_anti"
        ).drop("member")

    def _insert(
        self, incoming_df: DataFrame, manifest_df: DataFrame, manifest_name: str
    ) -> None:
        old_sizes, new_sizes = self._loads(manifest_df)
        if not new_sizes.any():
            return
        directory = self.directory.split_overfull(
            old_sizes + new_sizes, self.bucket_bytes
        )
        modified = directory.buckets[directory.by_slot(new_sizes) > 0]
        unchanged = self.files.keys() & set(
            np.setdiff1d(directory.buckets, modified).tolist()
        )
        rewrite_df = self._read(
            path for bucket, path in self.files.items() if bucket not in unchanged
        )
        out_dir = self._write(
            _merge_within_partitions(incoming_df).unionByName(rewrite_df), directory
        )
        non_empty = set(
            directory.buckets[directory.by_slot(old_sizes + new_sizes) > 0].tolist()
        )
        paths = {
            n: self.files[n] if n in unchanged else f"{out_dir}/bucket={n}"
            for n in non_empty
        }
        self._commit(directory, paths, [*self.rolls, manifest_name])

    def _as_entries(self, docs: DataFrame) -> DataFrame:
        raw_df = docs.select(F.col("doc_id").cast("long"), F.col("text").alias("raw"))
        unused_bits = _KEY_BITS - self.key_bits
        key = F.shiftleft(
            F.shiftrightunsigned(F.xxhash64("text"), unused_bits + 1), unused_bits
        )
        return with_computed_columns(
            raw_df, text=collapse_whitespace("raw").cast("binary")
        ).select(
            key.alias("key"),
            _digest("text").alias("text_sha256"),
            "text",
            F.col("doc_id").alias("keep_id"),
            F.lit(1).cast("long").alias("group_size"),
            (F.length("text").cast("long") + _ENTRY_OVERHEAD).alias("bytes"),
        )

    def _loads(self, manifest_df: DataFrame) -> np.ndarray:
        """Return bytes of distinct text per key range: row 0 is stored only, row 1 is incoming."""
        tagged_dfs = [
            df.select("key", "bytes", F.lit(is_new).alias("new"))
            for is_new, df in enumerate([self.entries(), manifest_df])
        ]
        combined_df = tagged_dfs[0].union(tagged_dfs[1])
        buckets_needed = (
            combined_df.agg(F.sum("bytes")).first()[0] or 0
        ) // self.bucket_bytes
        bits = max(
            self.directory.depth, min(buckets_needed.bit_length() + 2, _MAX_DEPTH)
        )
        distinct_df = combined_df.groupBy("key", "bytes").agg(F.max("new").alias("new"))
        totals = (
            distinct_df.groupBy("new", _key_prefix(bits)).agg(F.sum("bytes")).toArrow()
        )
        is_new, prefix, total_bytes = (column.to_numpy() for column in totals.columns)
        sizes = np.zeros((2, 1 << bits), np.int64)
        sizes[is_new, prefix] = total_bytes
        return sizes

    def _write(self, entries: DataFrame, directory: Directory) -> str:
        """Repartition by bucket, merge duplicates and write. Return the output folder name."""
        bucket_ids, partition_ids = np.unique(directory.buckets, return_inverse=True)
        slots = {
            "slot": np.arange(len(partition_ids)),
            "owner": partition_ids,
            "bucket": directory.buckets,
        }
        slots = F.broadcast(self.spark.createDataFrame(pa.table(slots)))

        def assign_buckets(df: DataFrame) -> DataFrame:
            return df.join(slots, _key_prefix(directory.depth) == F.col("slot"), "left")

        partitioned_df = assign_buckets(entries).repartitionById(
            len(bucket_ids), F.col("owner").cast("int")
        )
        merged_df = assign_buckets(
            _merge_within_partitions(partitioned_df.select(entries.columns))
        ).drop("slot", "owner")
        out_dir = f"buckets-{uuid.uuid4().hex}"
        write_table(merged_df, f"{self.folder}/{out_dir}", "bucket")
        return out_dir

    def _commit(
        self, directory: Directory, paths: dict[int, str], manifests: list[str]
    ) -> None:
        metadata = {
            "local_depths": directory.local_depths.tolist(),
            "files": paths,
            "rolls": manifests,
        }
        files.create_text_atomically(
            self.spark, self._path(self.version + 1), json.dumps(metadata)
        )
        self.version += 1
        self.directory, self.files, self.rolls = directory, paths, manifests

    def _path(self, version: int) -> str:
        return f"{self.folder}/directory-{version}.json"

    def _read(self, paths) -> DataFrame:
        folders = [f"{self.folder}/{path}" for path in paths]
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*folders)


def find_exact_duplicates(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Each duplicate group keeps its minimum id. Null text is treated as empty. A null id is kept
    only if its group has no non-null id. Rows with the same id and text are each counted and get
    the same result.
    """
    return TextIndex(docs.sparkSession, index_dir).add(docs)


def drop_exact_duplicates(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, unchanged, with one row per id and text."""
    kept_keys_df = (
        find_exact_duplicates(docs, index_dir)
        .where("kept")
        .select(_dedup_key("text_sha256"))
    )
    keyed_df = docs.select(
        _dedup_key(F.sha2(collapse_whitespace("text"), 256)), F.struct("*").alias("row")
    )
    row_num = F.row_number().over(
        Window.partitionBy("identity").orderBy(F.xxhash64("row.text"))
    )
    ranked_df = keyed_df.join(kept_keys_df, "identity", "left_semi").withColumn(
        "copy", row_num
    )
    return ranked_df.where("copy = 1").select("row.*")


def _dedup_key(digest: Column | str) -> Column:
    return F.concat_ws(":", digest, "doc_id").alias("identity")


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(text_col, 256))


def _key_prefix(bits: int) -> Column:
    return F.shiftright("key", _KEY_BITS - bits)


def _merge_within_partitions(entries: DataFrame) -> DataFrame:
    """Merge duplicate texts within each partition. Before a shuffle, this reduces hot-key skew."""
    return map_batches(
        entries.sortWithinPartitions("key"), _merge_sorted_batches, _ENTRY_SCHEMA
    )


def _merge_sorted_batches(batches: Batches) -> Batches:
    # Pre-aggregate each batch to limit buffering when a key spans many batches.
    return map(
        _merge_batch_duplicates,
        rebatch_by_key(map(_merge_batch_duplicates, batches), "key"),
    )


def _merge_batch_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    merged = []
    for _, key_entries in groupby(batch.to_pylist(), itemgetter("key")):
        chain = []
        for entry in key_entries:
            existing = next(
                (item for item in chain if item["text"] == entry["text"]), None
            )
            if existing is None:
                chain.append(entry)
            else:
                existing["group_size"] += entry["group_size"]
                existing["keep_id"] = min(
                    {existing["keep_id"], entry["keep_id"]} - {None}, default=None
                )
        merged += chain
    return pa.RecordBatch.from_pylist(merged, batch.schema)
