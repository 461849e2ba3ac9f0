"""Fetches a directory through a transport, and saves the responses chunk by chunk."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayatlas.operators.directory import chunk_of
from stayatlas.operators.extraction import extract_responses
from stayatlas.schemas import (
    CITIES,
    HOTELS,
    INPUT_SCHEMAS,
    INT,
    STAGES,
    WORLD,
    build_schema,
)
from stayatlas.site_profile import SiteProfile
from stayatlas.sources.profiles import save_site_profile, load_site_profile
from stayatlas.sources.scratch import materialize
from stayatlas.sources.table import Workspace
from stayatlas.sources.transports import Transport

_SCHEMA = StructType([*INPUT_SCHEMAS["fetches"], *build_schema(attempt=INT, chunk=INT)])


class Fetcher:
    """One attempt to populate a workspace's ``responses``, a fetch log with ``chunk`` and ``attempt``.

    Responses are persisted before they are read, so downstream steps never repeat a request and a
    later attempt fetches only uncommitted chunks. Each Spark job writes ``chunks_per_write`` chunks.
    """

    def __init__(
        self,
        workspace: Workspace,
        transport: Transport,
        site: SiteProfile | None = None,
        chunks_per_write: int = 8,
    ):
        self.responses = workspace.table("fetches", _SCHEMA, partition_by=["chunk"])
        self._transport = transport
        self._chunks_per_write = chunks_per_write
        self._site = site or load_site_profile(workspace.spark, workspace.folder)
        save_site_profile(workspace.spark, workspace.folder, self._site)
        segments = self.responses.segments()
        self._attempt = 1 + sum(label.startswith("attempt ") for label in segments)
        self.responses.commit({**segments, f"attempt {self._attempt}": None})

    def by_level(self, roots: DataFrame) -> None:
        """Crawl breadth-first from each root ``url``, fetching a URL once under its lowest chunk."""
        self._fetch_roots(roots)
        next_id = self._free_id()
        parallelism = roots.sparkSession.sparkContext.defaultParallelism
        for parent_stage, stage in zip(STAGES, STAGES[1:]):
            labels = [
                label
                for label in self.responses.segments()
                if label.startswith(parent_stage)
            ]
            # Repartition to avoid skew: a scan puts the largest files, and so chunks, in one task.
            responses = self.responses.read(WORLD, *labels).repartition(
                2 * parallelism, "url"
            )
            links = self._onward_links(responses, parent_stage)
            requests = materialize(
                links.groupBy("url").agg(F.min("chunk").alias("chunk"))
            )
            for chunks in self._unfinished(requests, stage):
                batch_requests = requests.where(F.col("chunk").isin(chunks))
                staged_dir = self._request(stage, batch_requests, next_id)
                self._finish(chunks, {stage: staged_dir})
                # The latest write contains the maximum id, so earlier writes need no rescan.
                (max_id,) = (
                    self.responses.read_folders([staged_dir])
                    .agg(F.max("fetch_id"))
                    .first()
                )
                next_id = next_id if max_id is None else max_id + 1

    def by_chunk(self, roots: DataFrame, stop_in_chunk: int | None = None) -> None:
        """Crawl each chunk from its countries down to its reviews, fetching a URL once per chunk.

        If ``stop_in_chunk`` is set, the attempt stops before committing that chunk.
        """
        self._fetch_roots(roots)
        country_links = materialize(
            self._onward_links(self.responses.read(WORLD), WORLD)
        )
        for chunks in self._unfinished(country_links, STAGES[-1]):
            staged_dirs = self._descend(country_links, chunks)
            if stop_in_chunk in chunks:
                return self._finish(chunks[: chunks.index(stop_in_chunk)], staged_dirs)
            self._finish(chunks, staged_dirs)

    def again(self, chunk: int) -> None:
        """Refetch one chunk from the saved root pages, replacing all its responses."""
        country_links = self._onward_links(self.responses.read(WORLD), WORLD)
        self._finish([chunk], self._descend(country_links, [chunk]))

    def _fetch_roots(self, roots: DataFrame) -> None:
        if WORLD not in (segments := self.responses.segments()):
            requests = roots.select(
                "url", F.lit(None).cast("int").alias("chunk")
            ).distinct()
            staged_dir = self._request(WORLD, requests, self._free_id())
            self.responses.commit({**segments, WORLD: staged_dir})

    def _descend(self, country_links: DataFrame, chunks: list[int]) -> dict[str, str]:
        """Fetch every level from the chunks' country links; return the staged directory per level."""
        links = country_links.where(F.col("chunk").isin(chunks))
        staged_dirs = {}
        next_id = self._free_id()
        for stage in STAGES[1:]:
            staged_dirs[stage] = self._request(stage, links.distinct(), next_id)
            if stage != STAGES[-1]:
                links = self._onward_links(
                    self.responses.read_folders([staged_dirs[stage]]), stage
                )
        return staged_dirs

    def _request(self, stage: str, requests: DataFrame, next_id: int) -> str:
        responses = self._transport(stage, requests.withColumn("stage", F.lit(stage)))
        fetch_id = (
            next_id
            + F.monotonically_increasing_id() * len(STAGES)
            + STAGES.index(stage)
        )
        metadata_columns = {"fetch_id": fetch_id, "attempt": F.lit(self._attempt)}
        return self.responses.stage(responses.withColumns(metadata_columns))

    def _finish(self, chunks: Sequence[int], staged_dirs: dict[str, str]) -> None:
        """Publish the chunks' staged partitions in a single commit, replacing any existing ones."""
        segments = self.responses.segments()
        for chunk in chunks:
            for stage, staged_dir in staged_dirs.items():
                segments[f"{stage} chunk {chunk}"] = self.responses.staged_partition(
                    staged_dir, chunk
                )
        self.responses.commit(segments)

    def _unfinished(self, requests: DataFrame, stage: str) -> Iterator[list[int]]:
        """Yield the requested chunks not yet committed for ``stage``, one batch per write."""
        segments = self.responses.segments()
        chunk_rows = requests.select("chunk").distinct().collect()
        pending = sorted(
            row.chunk
            for row in chunk_rows
            if f"{stage} chunk {row.chunk}" not in segments
        )
        for start in range(0, len(pending), self._chunks_per_write):
            yield pending[start : start + self._chunks_per_write]

    def _free_id(self) -> int:
        return self.responses.first_free_id("fetch_id")

    def _onward_links(self, responses: DataFrame, stage: str) -> DataFrame:
        """Extract the ``url`` and ``chunk`` of every link from a level's responses to the next level."""
        site = self._site
        pages = extract_responses(responses, [stage], site, keep=("stage", "chunk"))
        if stage == HOTELS:
            review_links = pages.select(
                F.col("details.values.reviews_url").alias("url"), "chunk"
            )
            return review_links.where(F.col("url").isNotNull())
        url = site.absolute_url(F.col("link.href"))
        chunk = F.col("chunk")
        return pages.select("chunk", F.posexplode("links").alias("pos", "link")).select(
            (site.localized_url(url) if stage == CITIES else url).alias("url"),
            (chunk_of(F.col("pos"), site) if stage == WORLD else chunk).alias("chunk"),
        )
