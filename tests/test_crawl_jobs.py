"""Test the HTML parsing jobs against a pure-Python reference crawl."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from stayatlas.plans import crawl, frontier, links, pages
from stayatlas.plans.loader import Loader
from stayatlas.plans.terms_sql import HOTELS, build_ranking_ctes
from stayatlas.schemas import FIELDS
from stayatlas.site_profile import SITE_PREFIX
from stayatlas.sources.table import Workspace
from stayatlas.streaming.crawl import stream_hotel_details, stream_review_join
from tests.support import plain_crawl
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.jobs import run
from tests.support.plain_crawl import (
    ReferenceCrawl,
    find,
    parse_hotel_details,
    parse_review_scores,
)
from tests.support.tables import read_rows

CHILD_LINKS = {"COUNTRIES": "city_link", "CITIES": "hotel_link"}


@pytest.fixture(scope="module")
def hotels(sql) -> list[dict]:
    return sql(f"WITH {HOTELS} FROM hotels").to_pylist()


def activity_points(reference: ReferenceCrawl) -> list[dict]:
    return [
        {
            "stage": stage,
            "url": url,
            "ts": reference.pages[stage, url]["fetched_at"],
            "chunk": chunk,
            "metric": stage if chunk is None else f"{stage}_chunk{chunk}",
            "value": 1,
            "run_id": 1,
        }
        for (stage, url), chunk in reference.requested.items()
        if stage != "REVIEWS" and (stage, url) in reference.pages
    ]


def expected_chunk_counts(reference: ReferenceCrawl) -> list[dict]:
    counts_by_chunk = defaultdict(Counter)
    status_columns = {"ok": "pages_ok", "fetch_failed": "pages_missing"}
    for name in ("countries", "cities", "hotel_links"):
        for link in getattr(reference, name):
            counts_by_chunk[link["chunk"]][name] += 1
    for record in reference.typed_records:
        counts = counts_by_chunk[record["chunk"]]
        counts[status_columns.get(record["page_status"], "pages_unreadable")] += 1
        counts["reviews_ok"] += record["review_status"] == "ok"
        counts["pictures"] += len(record["pictures"] or ())
    return [Counter(counts, chunk=chunk) for chunk, counts in counts_by_chunk.items()]


def expected_request_outcomes(reference: ReferenceCrawl) -> list[dict]:
    return [
        {
            "stage": stage,
            "url": url,
            "chunk": chunk,
            "failed": (page := reference.pages.get((stage, url))) is None,
            "status": page and page["status"],
            "html_chars": page and len(page["html"]),
        }
        for (stage, url), chunk in reference.requested.items()
    ]


def expected_records_by_url(reference: ReferenceCrawl) -> dict[str, dict]:
    def sort_key(record: dict) -> list:
        return [
            (record[name] is None, record[name] or "")
            for name in ("country", "city", "name")
        ]

    records_desc = sorted(reference.coded_records, key=sort_key, reverse=True)
    return {record["url"]: record for record in records_desc if record["url"] != "#"}


def test_frontiers(spark, data_dir, plain):
    assert_same_rows(run(frontier.country_frontier, spark, data_dir), plain.countries)
    assert_same_rows(run(frontier.city_frontier, spark, data_dir), plain.cities)
    assert_same_rows(run(frontier.hotel_frontier, spark, data_dir), plain.hotel_links)
    assert_same_rows(
        run(frontier.stage_counts, spark, data_dir), expected_chunk_counts(plain)
    )


def test_hotel_details_in_batch_and_streaming(spark, data_dir, plain):
    expected = [
        page | parse_hotel_details(page["html"]) for page in plain.pages_of("HOTELS")
    ]
    assert_same_rows(run(pages.extract_hotel_details, spark, data_dir), expected)
    assert_same_rows(run(stream_hotel_details, spark, data_dir), expected)


def test_review_scores(spark, data_dir, plain):
    expected = [
        {"reviews_url": page["url"], **parse_review_scores(page["html"])}
        for page in plain.pages_of("REVIEWS")
    ]
    assert_same_rows(run(pages.extract_review_scores, spark, data_dir), expected)


def test_select_elements(spark, data_dir, plain):
    expected = [
        {
            "selector": row["selector"],
            "url": page["url"],
            "pos": pos,
            "tag": node.tag,
            "lead_text": node.lead_text,
            "text": node.text,
            "attrs": sorted(f"{name}={value}" for name, value in node.attrs.items()),
        }
        for row in read_rows(data_dir, "page_selectors")
        for page in plain.pages_of(row["stage"])
        for pos, node in enumerate(find(page["html"], row["selector"]))
    ]
    assert_same_rows(run(pages.select_elements, spark, data_dir), expected)


def test_select_foreign_elements(spark, data_dir):
    expected = [
        page
        | {
            "selector": name,
            "pos": pos,
            "text": node.text,
            "href": node.attrs.get("href"),
        }
        for page in read_rows(data_dir, "pages")
        for name in ("nav_link", "heading")
        for pos, node in enumerate(find(page["html"], name))
    ]
    assert_same_rows(run(pages.select_foreign_elements, spark, data_dir), expected)


def test_selector_drift(spark, data_dir, plain):
    expected = []
    ok_fetches = [
        row
        for row in plain.fetches
        if row["html"] and 200 <= (row["status"] or 0) <= 299
    ]
    for selector in read_rows(data_dir, "page_selectors"):
        matches_by_day = defaultdict(list)
        prior_matches = []
        for row in ok_fetches:
            if row["stage"] == selector["stage"]:
                matches_by_day[row["fetched_at"].date()].append(
                    bool(find(row["html"], selector["selector"]))
                )
        for day, matches in matches_by_day.items():
            counts = {"day": day, "responses": len(matches), "matched": sum(matches)}
            prior_share = (
                sum(prior_matches) / len(prior_matches) if prior_matches else None
            )
            shares = {
                "share": sum(matches) / len(matches),
                "earlier_share": prior_share,
            }
            expected.append(selector | counts | shares)
            prior_matches += matches
    assert_same_rows(run(pages.selector_drift, spark, data_dir), expected)


def test_load_stores_records_and_logs_activity(spark, data_dir, plain, tmp_path):
    assert_same_rows(
        run(crawl.crawl_and_load, spark, data_dir, str(tmp_path)), plain.coded_records
    )
    activity_df = Loader(Workspace(spark, str(tmp_path))).activity.read()
    assert_same_rows(activity_df.drop("point_id"), activity_points(plain))
    assert activity_df.select("point_id").distinct().count() == activity_df.count()


def test_dry_run_writes_only_activity_log(spark, data_dir, plain, tmp_path):
    assert_same_rows(
        run(crawl.crawl_dry_run, spark, data_dir, str(tmp_path)),
        expected_chunk_counts(plain),
    )
    assert [path.name for path in tmp_path.iterdir()] == ["activity_points"]


def test_typed_records(spark, data_dir, plain):
    assert_same_rows(
        run(crawl.crawl_typed_records, spark, data_dir), plain.typed_records
    )


def test_activity_log(spark, data_dir, plain):
    assert_same_rows(
        run(crawl.crawl_activity_log, spark, data_dir), activity_points(plain)
    )


def test_resumed_load_matches_uninterrupted_load(spark, data_dir, plain):
    expected = [
        row | {"attempt": 2 if row["chunk"] else 1} for row in plain.coded_records
    ]
    assert_same_rows(run(crawl.crawl_resume, spark, data_dir), expected)


def test_redo_chunk_reprocesses_only_target_chunk(spark, data_dir, plain):
    cutoff = datetime(2024, 4, 6, tzinfo=UTC)
    initial_crawl = ReferenceCrawl(
        [row for row in plain.fetches if row["fetched_at"] < cutoff]
    )
    expected = [
        row | {"redone": False} for row in initial_crawl.coded_records if row["chunk"]
    ]
    expected += [
        row | {"redone": True} for row in plain.coded_records if not row["chunk"]
    ]
    assert_same_rows(run(crawl.crawl_redo_chunk, spark, data_dir), expected)


def test_rerun_report(spark, data_dir, plain):
    existing_urls = defaultdict(list)
    added_urls = defaultdict(list)
    expected = []
    for urls, rows in (
        (existing_urls, read_rows(data_dir, "hotel_docs")),
        (added_urls, plain.coded_records),
    ):
        for row in rows:
            urls[row["country"]].append(row["url"])
    for country in {*existing_urls, *added_urls}:
        urls = existing_urls[country] + added_urls[country]
        valid_urls = [url for url in urls if url not in (None, "#")]
        expected.append(
            {
                "country": country,
                "docs_before": len(existing_urls[country]),
                "docs_added": len(added_urls[country]),
                "docs_after": len(urls),
                "placeholders": urls.count("#"),
                "real_urls": len(set(valid_urls)),
                "new_urls": len(set(valid_urls) - set(existing_urls[country])),
                "repeats": len(valid_urls) - len(set(valid_urls)),
            }
        )
    assert_same_rows(run(crawl.crawl_rerun_append, spark, data_dir), expected)


def test_upsert_and_change_preview(spark, data_dir, plain, hotels):
    def normalize(value):
        return set(value) if isinstance(value, list) else value

    stored = {hotel["url"]: hotel | {"action": "kept"} for hotel in hotels}
    crawled = {
        url: record | {"action": "updated" if url in stored else "inserted"}
        for url, record in expected_records_by_url(plain).items()
    }
    assert_same_rows(
        run(crawl.upsert_crawl, spark, data_dir), list((stored | crawled).values())
    )

    changes = [(url, "added", None) for url in crawled.keys() - stored.keys()]
    changes += [(url, "removed", None) for url in stored.keys() - crawled.keys()]
    for url in stored.keys() & crawled.keys():
        changed_fields = [
            f for f in FIELDS if normalize(stored[url][f]) != normalize(crawled[url][f])
        ]
        changes += (
            [(url, "changed", ",".join(sorted(changed_fields)))]
            if changed_fields
            else []
        )
    expected = [
        dict(zip(("url", "change", "changed_fields"), change)) for change in changes
    ]
    assert_same_rows(run(crawl.crawl_changes, spark, data_dir), expected)


def test_search_over_fresh_crawl(spark, data_dir, plain):
    columns = ("url", "name", "city", "country", "price", "description")
    schema = pa.schema({"doc_id": pa.int64(), **dict.fromkeys(columns, pa.string())})
    docs = [
        record | {"doc_id": doc_id} for doc_id, record in enumerate(plain.coded_records)
    ]
    connection = duckdb.connect().register("docs", pa.Table.from_pylist(docs, schema))
    ranked = connection.sql(
        f"""WITH saved AS (FROM '{data_dir}/saved_queries.parquet'), {build_ranking_ctes("docs", "saved")}
        SELECT * REPLACE (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, url,
            name NULLS FIRST, city NULLS FIRST, country NULLS FIRST) AS rank)
        FROM saved JOIN docs_ranking USING (text) JOIN docs USING (doc_id)"""
    )
    hits = ranked.to_arrow_table().to_pylist()
    expected = [hit for hit in hits if hit["rank"] <= 50 and hit["url"] != "#"]
    assert_same_rows(run(crawl.crawl_index_search, spark, data_dir), expected)


def test_fetch_levels(spark, data_dir, plain):
    assert_same_rows(
        run(crawl.crawl_fetch_levels, spark, data_dir), expected_request_outcomes(plain)
    )


def test_fetch_chunks(spark, data_dir, plain):
    def expected_chunk_outcomes(
        reference: ReferenceCrawl, chunk: int | None, attempt: int
    ) -> list[dict]:
        reference.countries = [
            row for row in initial_crawl.countries if row["chunk"] == chunk
        ]
        rows = [
            row | {"attempt": attempt} for row in expected_request_outcomes(reference)
        ]
        return [row for row in rows if row["chunk"] == chunk]

    cutoff = datetime(2024, 4, 6, tzinfo=UTC)
    initial_log = [
        r if r["fetched_at"] < cutoff else r | {"html": None} for r in plain.fetches
    ]
    initial_crawl = ReferenceCrawl(initial_log)
    expected = expected_chunk_outcomes(
        ReferenceCrawl(initial_log), None, 1
    ) + expected_chunk_outcomes(ReferenceCrawl(initial_log), 1, 1)
    for chunk in {row["chunk"] for row in initial_crawl.countries} - {1}:
        expected += expected_chunk_outcomes(
            ReferenceCrawl(plain.fetches), chunk, 2 if chunk else 3
        )
    assert_same_rows(run(crawl.crawl_fetch_chunks, spark, data_dir), expected)


def test_search_ranks_before_and_after_refresh(spark, data_dir, plain, hotels):
    def rank_hits(records, prefix: str) -> dict:
        columns = ("url", "name", "city", "country", "description")
        schema = pa.schema(dict.fromkeys(("doc_id", *columns), pa.string()))
        docs = pa.Table.from_pylist(
            [row | {"doc_id": row["url"]} for row in records], schema
        )
        ranked = (
            duckdb.connect()
            .register("docs", docs)
            .execute(f"""WITH saved AS (FROM '{data_dir}/saved_queries.parquet'),
            {build_ranking_ctes("docs", "saved")} SELECT query_id, doc_id, rank, score
            FROM saved JOIN docs_ranking USING (text) WHERE rank <= 50""")
            .fetchall()
        )
        return {
            row[:2]: {f"{prefix}_rank": row[2], f"{prefix}_score": row[3]}
            for row in ranked
        }

    merged = {hotel["url"]: hotel for hotel in hotels} | expected_records_by_url(plain)
    old_hits = rank_hits(hotels, "old")
    new_hits = rank_hits(merged.values(), "new")
    unranked = dict.fromkeys(("old_rank", "old_score", "new_rank", "new_score"))
    expected = [
        dict(zip(("query_id", "url"), key))
        | unranked
        | old_hits.get(key, {})
        | new_hits.get(key, {})
        for key in old_hits.keys() | new_hits.keys()
    ]
    assert_same_rows(run(crawl.crawl_refresh_search, spark, data_dir), expected)


def test_retire_delisted_hotels(spark, data_dir, plain, hotels):
    listed_urls = {link["url"] for link in plain.hotel_links}
    fully_crawled_cities = {
        (link["country"], link["city"]) for link in plain.hotel_links
    } - {
        (city["country"], city["city"])
        for city in plain.cities
        if not plain_crawl.links(plain.html("CITIES", city["url"]), "hotel_link")
    }
    doc_counts = Counter(row["url"] for row in read_rows(data_dir, "hotel_docs"))
    expected = []
    for hotel in hotels:
        url = hotel["url"]
        city_key = (hotel["country"], hotel["city"])
        retired = (
            url not in listed_urls
            and None not in city_key
            and city_key in fully_crawled_cities
        )
        verdict = (
            "listed" if url in listed_urls else "retired" if retired else "unverified"
        )
        counts = {
            "docs_kept": doc_counts[url] * (not retired),
            "docs_archived": doc_counts[url] * retired,
        }
        expected.append(hotel | counts | {"verdict": verdict})
    assert_same_rows(run(crawl.retire_delisted_hotels, spark, data_dir), expected)


def test_rebalance_frontier_preserves_rows_and_limits_skew(spark, data_dir, plain):
    result = run(frontier.rebalance_frontier, spark, data_dir)
    assert_same_rows(result.drop("worker", "worker_rows"), plain.hotel_links)
    rows = collect_rows(result)
    rows_per_worker = Counter(row["worker"] for row in rows)
    assert all(
        0 <= r["worker"] < 128 and r["worker_rows"] == rows_per_worker[r["worker"]]
        for r in rows
    )
    assignments = {
        ((row["country"], row["city"], row["name"]), row["worker"]) for row in rows
    }
    assert len(dict(assignments)) == len(assignments)
    keys_per_worker = Counter(worker for _, worker in assignments)
    assert all(
        num_keys <= 10 + 2 * len(assignments) / 128
        for num_keys in keys_per_worker.values()
    )


def test_partition_sizes_sum_to_row_count(spark, data_dir, plain):
    totals = Counter()
    for row in collect_rows(run(frontier.partition_sizes, spark, data_dir)):
        totals[row["frontier"], row["phase"]] += row["rows"]
    frontiers = {
        "countries": plain.countries,
        "cities": plain.cities,
        "hotels": plain.hotel_links,
    }
    for name, rows in frontiers.items():
        assert totals[name, "before"] == totals[name, "after"] == len(rows)


def test_lost_subtrees(spark, data_dir, plain, hotels):
    linked_pages = {
        ("COUNTRIES", row["url"], row["country"], None) for row in plain.countries
    }
    linked_pages |= {
        ("CITIES", row["url"], row["country"], row["city"]) for row in plain.cities
    }
    hotel_counts = Counter()
    for hotel in hotels:
        has_country = hotel["country"] is not None
        hotel_counts["COUNTRIES", hotel["country"], None] += has_country
        hotel_counts["CITIES", hotel["country"], hotel["city"]] += (
            has_country and hotel["city"] is not None
        )
    expected = [
        {
            "stage": stage,
            "url": url,
            "country": country,
            "city": city,
            "cause": "no_links" if (stage, url) in plain.pages else "missing_page",
            "known_hotels": hotel_counts[stage, country, city],
        }
        for stage, url, country, city in linked_pages
        if not plain_crawl.links(plain.html(stage, url), CHILD_LINKS[stage])
    ]
    assert_same_rows(run(frontier.lost_subtrees, spark, data_dir), expected)


def test_orphan_pages(spark, data_dir, plain):
    listed_pages = {
        (
            ("CITIES", url)
            if stage == "COUNTRIES"
            else ("HOTELS", url.replace("en-gb", "en-us"))
        )
        for stage, selector in CHILD_LINKS.items()
        for page in plain.pages_of(stage)
        for _, url in plain_crawl.links(page["html"], selector)
    }
    expected = [
        page | {"listed": key in listed_pages}
        for key, page in plain.pages.items()
        if key not in plain.requested and page["stage"] != "REVIEWS"
    ]
    assert_same_rows(run(frontier.orphan_pages, spark, data_dir), expected)


def test_link_depths(spark, data_dir, plain):
    adjacency = {url: set() for _, url in plain.pages}
    for page in plain.pages.values():
        for _, url in plain_crawl.links(page["html"], "anchor"):
            is_hotel_url = url.startswith(f"{SITE_PREFIX}/hotel/")
            adjacency[page["url"]].add(
                url.replace("en-gb", "en-us") if is_hotel_url else url
            )
    visited, depth = {}, 0
    level = {page["url"]: None for page in plain.pages_of("WORLD")}
    while level:
        visited |= {
            url: {"depth": depth, "parent_url": parent} for url, parent in level.items()
        }
        parents, depth = sorted(level, reverse=True), depth + 1
        level = {
            url: parent
            for parent in parents
            for url in adjacency.get(parent, ())
            if url not in visited
        }
    unreachable = {"depth": None, "parent_url": None}
    expected = [{"url": url, **visited.get(url, unreachable)} for url in adjacency]
    assert_same_rows(run(links.link_depths, spark, data_dir), expected)


def test_hotel_link_rank(spark, data_dir, plain):
    node_ids = {
        page["url"]: node_id for node_id, page in enumerate(plain.pages_of("HOTELS"))
    }
    adjacency = np.zeros((len(node_ids), len(node_ids)))
    for source, node_id in node_ids.items():
        for _, url in plain_crawl.links(plain.html("HOTELS", source), "anchor"):
            adjacency[node_id, node_ids.get(url.replace("en-gb", "en-us"), node_id)] = 1
    np.fill_diagonal(adjacency, 0)
    out_degree = adjacency.sum(axis=1)
    importance = np.ones(len(node_ids))
    for _ in range(150):
        dangling_share = importance[out_degree == 0].sum() / max(len(node_ids), 1)
        importance = 0.15 + 0.85 * (
            importance / np.maximum(out_degree, 1) @ adjacency + dangling_share
        )
    rows = collect_rows(run(links.hotel_link_rank, spark, data_dir))
    assert sorted(row["url"] for row in rows) == sorted(node_ids)
    for row in rows:
        node_id = node_ids[row["url"]]
        assert (row["in_links"], row["out_links"]) == (
            adjacency[:, node_id].sum(),
            out_degree[node_id],
        )
        assert row["importance"] == pytest.approx(importance[node_id], rel=0.01)


def test_stream_review_join(spark, data_dir, plain):
    reviews_by_url, expected = defaultdict(list), []
    for row in plain.fetches:
        if row["stage"] == "REVIEWS" and row["html"] is not None:
            reviews_by_url[row["url"]].append(row)
    for row in plain.fetches:
        if row["stage"] == "HOTELS" and (
            url := parse_hotel_details(row["html"])["reviews_url"]
        ):
            start, end = row["fetched_at"], row["fetched_at"] + timedelta(minutes=5)
            matched_review = next(
                (r for r in reviews_by_url[url] if start <= r["fetched_at"] <= end), {}
            )
            review_fields = {
                "reviews_url": url,
                "review_fetch_id": matched_review.get("fetch_id"),
            }
            expected.append(
                row | review_fields | parse_review_scores(matched_review.get("html"))
            )
    assert_same_rows(run(stream_review_join, spark, data_dir), expected)
