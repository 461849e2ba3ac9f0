"""Jobs that crawl the directory and load its hotels."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.concurrency import together
from stayatlas.functions.record import is_placeholder
from stayatlas.operators.crawl_reports import classify_listings
from stayatlas.operators.directory import Directory
from stayatlas.operators.history import diff_against_store, rerun_report
from stayatlas.operators.joins import skew_join
from stayatlas.operators.ranking import Queries, search_records
from stayatlas.operators.records import (
    get_current_hotels,
    encode_sentinels,
    upsert_by_url,
    deduplicate_by_url,
    drop_placeholders,
)
from stayatlas.plans.fetcher import Fetcher
from stayatlas.plans.loader import Loader
from stayatlas.plans.row_counts import check_row_count
from stayatlas.schemas import CITIES, FIELDS, WORLD
from stayatlas.site_profile import SiteProfile
from stayatlas.sources.hotel_store import HotelStore
from stayatlas.sources.http import DEFAULT_CLIENT, HttpClient
from stayatlas.sources.index_store import IndexStore
from stayatlas.sources.inputs import read_input
from stayatlas.sources.profiles import load_site_profile
from stayatlas.sources.scratch import materialize
from stayatlas.sources.searchable_hotels import SearchableHotels
from stayatlas.sources.table import Workspace
from stayatlas.sources.transports import HttpTransport, RecordedTransport, Transport

_LINK_COLUMNS = ("chunk", "country", "city", "name", "url")
_INITIAL_CRAWL_CUTOFF = "2024-04-06T00:00:00Z"


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "fetches", spread=True)


def _filter_fetched_before(fetches: DataFrame, cutoff: str) -> DataFrame:
    return fetches.where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp"))


def _site(
    spark: SparkSession, data_dir: str, out_dir: str | None, prefix: str | None = None
) -> SiteProfile:
    site = load_site_profile(spark, out_dir, data_dir)
    return replace(site, prefix=prefix) if prefix else site


def _create_loader(spark: SparkSession, data_dir: str, out_dir: str | None) -> Loader:
    return Loader(Workspace(spark, out_dir), _site(spark, data_dir, out_dir))


def _build_encoded_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    directory = Directory.read(
        _read_fetches(spark, data_dir), _site(spark, data_dir, out_dir)
    )
    return encode_sentinels(directory.records)


def _select_outcomes(responses: DataFrame, *leading_columns: str) -> DataFrame:
    html_length = F.length("html").cast("long").alias("html_chars")
    return responses.select(
        *leading_columns, F.isnull("html").alias("failed"), "status", html_length
    )


def crawl_and_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_prefix: str | None = None,
    dry_run: bool = False,
    run_id: int | None = None,
    chunks_per_write: int = 8,
) -> DataFrame:
    """Traverse the fetched directory and append one sentinel-encoded record per hotel link.

    Each chunk of countries is saved separately, and its size is logged. Without a ``run_id``,
    resumes an interrupted run or else starts a new one. Returns the store's contents. A ``dry_run``
    writes no records and returns what each chunk would load. Both modes log activity.
    """
    site = _site(spark, data_dir, out_dir, site_prefix)
    loader = Loader(Workspace(spark, out_dir), site, chunks_per_write)
    run_id = loader.store.next_run_id() if run_id is None else run_id
    if dry_run:
        return loader.dry_run(_read_fetches(spark, data_dir), run_id)
    loader.load(_read_fetches(spark, data_dir), run_id)
    return loader.store.read().select("chunk", *FIELDS)


def crawl_dry_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract all records without storing them, and count each chunk's links, pages and pictures.

    Returns one row per chunk. Hotel links are broken down into ok, missing and unreadable pages,
    which reveals a broken selector before any record is written.
    """
    return crawl_and_load(spark, data_dir, out_dir, dry_run=True)


def crawl_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_at_chunk: int = 1,
) -> DataFrame:
    """Interrupt a load with one chunk written but uncommitted, then resume it in a second attempt.

    The attempts share only the input and the output directory. Returns the store's contents, with
    the ``attempt`` that wrote each row. No rows are lost or duplicated.
    """
    fetches = _read_fetches(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    _create_loader(spark, data_dir, workspace.folder).load(
        fetches, run_id=1, stop_at_chunk=stop_at_chunk
    )
    resumed_loader = Loader(workspace)
    resumed_loader.load(fetches, run_id=1)
    return resumed_loader.store.read().select(
        *_LINK_COLUMNS, "rate", "hotel_clean", "price", "attempt"
    )


def crawl_redo_chunk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunk: int = 0,
    loaded_at: str = _INITIAL_CRAWL_CUTOFF,
) -> DataFrame:
    """Reload one chunk of the store from the latest pages, leaving the other chunks unchanged.

    An empty store is first initialized from the fetches before ``loaded_at``.
    ``redone`` marks the replaced rows.
    """
    fetches = _read_fetches(spark, data_dir)
    loader = _create_loader(spark, data_dir, out_dir)
    if loader.store.next_run_id() == 1:
        loader.load(_filter_fetched_before(fetches, loaded_at), run_id=1)
    run_id = loader.store.new_run_id()
    loader.redo(fetches, run_id, chunk)
    is_reloaded = (F.col("run_id") == run_id).alias("redone")
    return loader.store.read().select(
        *_LINK_COLUMNS, "rate", "address", "hotel_clean", "price", is_reloaded
    )


def crawl_rerun_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the crawl to the docs from earlier runs, and report duplicates per country.

    The store has no unique key, so nothing is overwritten. ``repeats`` counts the docs beyond the
    first for each non-placeholder URL, and ``new_urls`` counts the URLs that are new to the country.
    Each call starts a new run, unless it resumes an interrupted one.
    """
    loader = _create_loader(spark, data_dir, out_dir)
    loader.store.import_docs(read_input(spark, data_dir, "hotel_docs"))
    run_id = loader.store.next_run_id()
    loader.load(_read_fetches(spark, data_dir), run_id)
    return rerun_report(loader.store.read(), run_id)


def upsert_crawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the crawled records into a hotel table by URL, in a single commit.

    The table is initialized from the store's hotels. Placeholders go to a separate table, so a
    failed page never overwrites a valid record. ``action`` marks a row as inserted, updated or kept.
    """
    workspace = Workspace(spark, out_dir)
    table = workspace.table("hotels")

    def initialize_table() -> None:
        if not table.segments():
            hotels = get_current_hotels(
                read_input(spark, data_dir, "hotel_docs"), *FIELDS
            )
            table.replace(hotels.select(*FIELDS, F.lit("kept").alias("action")))

    def prepare_updates() -> DataFrame:
        records = materialize(_build_encoded_records(spark, data_dir, out_dir))
        workspace.publish("placeholders", records.where(is_placeholder()))
        return deduplicate_by_url(records)

    _, updates = together(spark, initialize_table, prepare_updates)
    return table.replace(upsert_by_url(table.read(), updates)).read()


def crawl_refresh_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the crawl into a searchable hotel table, and report ranking changes per saved query.

    The table is initialized from the store's hotels, and only inserted or updated hotels are
    reindexed. Returns one row per query and URL in the top 50 before or after, with both ranks.
    """
    hotels = SearchableHotels(Workspace(spark, out_dir))
    queries = Queries.of(read_input(spark, data_dir, "saved_queries"))

    def get_hits(prefix: str) -> DataFrame:
        return hotels.search(queries).toDF(
            "query_id", "url", f"{prefix}_rank", f"{prefix}_score"
        )

    def get_baseline_hits() -> DataFrame:
        if not hotels.is_started():
            hotels.merge(
                get_current_hotels(read_input(spark, data_dir, "hotel_docs"), *FIELDS)
            )
        return materialize(get_hits("old"))

    baseline_hits, records = together(
        spark,
        get_baseline_hits,
        lambda: _build_encoded_records(spark, data_dir, out_dir),
    )
    hotels.merge(deduplicate_by_url(records))
    return baseline_hits.join(get_hits("new"), ["query_id", "url"], "full")


def retire_delisted_hotels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move the hotels that the directory no longer lists from the store to an archive.

    Returns one row per hotel, with its ``verdict`` and counts of kept and archived docs. A hotel whose
    city could not be read is kept as 'unverified', so a broken or empty crawl archives nothing.
    """
    workspace = Workspace(spark, out_dir)
    store = HotelStore(workspace)
    store.import_docs(read_input(spark, data_dir, "hotel_docs"))
    archive = workspace.table("archived_docs", store.read().schema)
    site = _site(spark, data_dir, out_dir)
    docs_before = store.read().union(archive.read())
    directory = Directory.read(
        read_input(spark, data_dir, "fetches"), site, down_to=CITIES
    )
    listing_statuses = materialize(
        classify_listings(directory.with_stored_links(), docs_before)
    )

    # Archive before deleting, so that a failure between the two steps loses no data.
    delisted_docs = skew_join(
        store.read(), listing_statuses.where("verdict = 'retired'"), "url", "left_semi"
    )
    if not delisted_docs.isEmpty():
        archive.append(delisted_docs.join(archive.read(), "doc_id", "left_anti"))
        store.remove(delisted_docs.select("doc_id"))
    docs_after = store.read().select("url", F.lit(True).alias("kept"))
    docs_after = docs_after.union(archive.read().select("url", F.lit(False)))
    check_row_count(
        "retiring hotels",
        docs_before.select("doc_id").distinct().count(),
        docs_after.count(),
    )
    counts = docs_after.groupBy("url").agg(
        F.count_if("kept").alias("docs_kept"),
        F.count_if(~F.col("kept")).alias("docs_archived"),
    )
    return listing_statuses.join(counts, "url")


def crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge without writing: list the hotels the crawl adds, changes or no longer finds.

    A spike in 'removed' URLs, or in changes to one field, indicates a broken crawl or selector.
    """
    records = _build_encoded_records(spark, data_dir)
    return diff_against_store(
        read_input(spark, data_dir, "hotel_docs"), deduplicate_by_url(records)
    )


def crawl_typed_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one record per hotel link, with nulls and page statuses instead of sentinel values.

    ``page_status`` and ``review_status`` are 'ok', 'fetch_failed' or 'parse_failed'. Fields from
    a page that is not 'ok' are null; columns derived from the link are always populated.
    """
    directory = Directory.read(
        _read_fetches(spark, data_dir), _site(spark, data_dir, out_dir)
    )
    records = directory.records.select(
        "chunk", *FIELDS, "review_total", "page_status", "review_status"
    )
    return Workspace(spark, out_dir).publish(
        "typed_hotels", records, partition_by=["chunk"]
    )


def crawl_activity_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run_id: int = 1
) -> DataFrame:
    """Log one data point per directory or hotel page that the crawl reaches, by stage and chunk.

    Each page is counted once, under the lowest-numbered chunk that links to it, with a metric such
    as 'CITIES_chunk2'. Missing pages and review pages are not logged.
    """
    loader = Loader(Workspace(spark, out_dir))
    site = _site(spark, data_dir, out_dir)
    directory = Directory.outline(read_input(spark, data_dir, "fetches"), site)
    loader.log_activity(directory, run_id, f"run {run_id}")
    return loader.activity.read().drop("point_id", "run_id")


def crawl_index_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full refresh: truncate the tables, crawl, rebuild the index and run the saved queries.

    Doc ids are regenerated on each run, so ties are broken by url, name, city and country.
    Placeholders are dropped after ranking, so ranks may have gaps.
    """
    workspace = Workspace(spark, out_dir)
    loader = _create_loader(spark, data_dir, workspace.folder)
    index = IndexStore(workspace)
    loader.reset()
    index.clear()
    loader.load(_read_fetches(spark, data_dir), run_id=1)
    docs = loader.store.read()
    tie_breakers = ["url", "name", "city", "country"]
    queries = Queries.of(read_input(spark, data_dir, "saved_queries"))
    display_records = docs.select("doc_id", *tie_breakers, "price")
    hits = search_records(
        index.rebuild(docs).read(), queries, display_records, tie_breakers
    )
    return drop_placeholders(hits).select(
        "query_id", "rank", "score", *tie_breakers, "price"
    )


def crawl_fetch_levels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_prefix: str | None = None,
    root_path: str | None = None,
    transport: Transport | None = None,
    chunks_per_write: int = 8,
) -> DataFrame:
    """Fetch the directory breadth-first, each URL once, and return the outcome of each request.

    The crawl starts at ``root_path``, or else at the root URLs in the fetch log. Without a
    ``transport``, responses are replayed from that log. They are written to the ``fetches`` table in
    ``out_dir``, which other jobs can use as their input directory. After an interruption, a rerun
    fetches only the uncommitted chunks of each level.
    """
    site = _site(spark, data_dir, out_dir, site_prefix)
    if root_path:
        roots = spark.range(1).select(F.lit(site.prefix + root_path).alias("url"))
    else:
        roots = read_input(spark, data_dir, "fetches").where(F.col("stage") == WORLD)
    transport = transport or RecordedTransport(read_input(spark, data_dir, "fetches"))
    fetcher = Fetcher(Workspace(spark, out_dir), transport, site, chunks_per_write)
    fetcher.by_level(roots)
    return _select_outcomes(fetcher.responses.read(), "stage", "url", "chunk")


def crawl_fetch_chunks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_in_chunk: int = 2,
    stopped_at: str = _INITIAL_CRAWL_CUTOFF,
    chunk_again: int = 0,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch chunk by chunk in three attempts: stop midway, resume, then refetch one chunk.

    Without a ``transport``, replays the fetch log; the first attempt sees only fetches before
    ``stopped_at``. Returns the outcome of each stored request, with the ``attempt`` that wrote it.
    """
    fetches = read_input(spark, data_dir, "fetches")
    workspace = Workspace(spark, out_dir)
    roots = fetches.where(F.col("stage") == WORLD)
    site = _site(spark, data_dir, out_dir)

    def create_fetcher(fetch_log: DataFrame) -> Fetcher:
        return Fetcher(workspace, transport or RecordedTransport(fetch_log), site)

    create_fetcher(_filter_fetched_before(fetches, stopped_at)).by_chunk(
        roots, stop_in_chunk
    )
    create_fetcher(fetches).by_chunk(roots)
    final_fetcher = create_fetcher(fetches)
    final_fetcher.again(chunk_again)
    return _select_outcomes(
        final_fetcher.responses.read(), "chunk", "stage", "url", "attempt"
    )


def crawl_live_site(
    spark: SparkSession,
    data_dir: str,
    site_prefix: str,
    out_dir: str | None = None,
    root_path: str | None = None,
    workers: int = 128,
    requests_per_second: float = 50.0,
    client: HttpClient = DEFAULT_CLIENT,
) -> DataFrame:
    """Fetch the directory over HTTP. This sends real requests, so ``site_prefix`` is required."""
    transport = HttpTransport(site_prefix, client, workers, requests_per_second)
    return crawl_fetch_levels(
        spark, data_dir, out_dir, site_prefix, root_path, transport
    )
