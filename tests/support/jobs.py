"""Output schemas that users rely on, for jobs that have no reference SQL query."""

from collections.abc import Callable

from pyspark.sql import DataFrame

EXPECTED_SCHEMAS = {
    "approx_daily_reach": (
        "day date, searches bigint, visitors bigint, texts bigint, week_visitors bigint"
    ),
    "approx_price_quantiles": (
        "country string, priced bigint, p10 bigint, p50 bigint, p90 bigint, p99 bigint"
    ),
    "city_frontier": "chunk int, country string, country_url string, city string, url string",
    "country_frontier": "root_url string, country_pos int, chunk int, country string, url string",
    "crawl_activity_log": (
        "stage string, url string, ts timestamp, chunk int, metric string, value bigint"
    ),
    "crawl_and_load": (
        "chunk int, country string, city string, name string, url string, latitude float, "
        "longitude float, rate float, address string, pictures array<string>, description string, "
        "reviews_url string, hotel_clean float, hotel_comfort float, hotel_location float, "
        "hotel_services float, hotel_staff float, hotel_value float, hotel_wifi float, "
        "price string"
    ),
    "crawl_changes": "url string, change string, changed_fields string",
    "crawl_dry_run": (
        "chunk int, countries bigint, cities bigint, hotel_links bigint, pages_ok bigint, "
        "pages_missing bigint, pages_unreadable bigint, reviews_ok bigint, pictures bigint"
    ),
    "crawl_fetch_chunks": (
        "chunk int, stage string, url string, attempt int, failed boolean, status int, "
        "html_chars bigint"
    ),
    "crawl_fetch_levels": (
        "stage string, url string, chunk int, failed boolean, status int, html_chars bigint"
    ),
    "crawl_index_search": (
        "query_id bigint, rank int, score double, url string, name string, city string, "
        "country string, price string"
    ),
    "crawl_live_site": (
        "stage string, url string, chunk int, failed boolean, status int, html_chars bigint"
    ),
    "crawl_redo_chunk": (
        "chunk int, country string, city string, name string, url string, rate float, "
        "address string, hotel_clean float, price string, redone boolean"
    ),
    "crawl_refresh_search": (
        "query_id bigint, url string, old_rank int, old_score double, new_rank int, "
        "new_score double"
    ),
    "crawl_rerun_append": (
        "country string, docs_before bigint, docs_added bigint, docs_after bigint, "
        "placeholders bigint, real_urls bigint, new_urls bigint, repeats bigint"
    ),
    "crawl_resume": (
        "chunk int, country string, city string, name string, url string, rate float, "
        "hotel_clean float, price string, attempt int"
    ),
    "crawl_typed_records": (
        "chunk int, country string, city string, name string, url string, latitude double, "
        "longitude double, rate double, address string, pictures array<string>, "
        "description string, reviews_url string, hotel_clean double, hotel_comfort double, "
        "hotel_location double, hotel_services double, hotel_staff double, hotel_value double, "
        "hotel_wifi double, price string, review_total double, page_status string, "
        "review_status string"
    ),
    "extract_hotel_details": (
        "url string, page_status string, latitude double, longitude double, rate double, "
        "address string, pictures array<string>, description string, reviews_url string, "
        "price string"
    ),
    "extract_review_scores": (
        "reviews_url string, review_status string, review_total double, hotel_clean double, "
        "hotel_comfort double, hotel_location double, hotel_services double, hotel_staff double, "
        "hotel_value double, hotel_wifi double"
    ),
    "hotel_frontier": (
        "chunk int, country string, city string, name string, url string, fetch_url string"
    ),
    "hotel_link_rank": "url string, in_links bigint, out_links bigint, importance double",
    "learn_prices": "doc_id bigint, role string, dollars bigint, predicted_dollars double",
    "learn_ranking": (
        "request_id bigint, doc_id bigint, role string, opened boolean, base_rank int, "
        "new_rank int"
    ),
    "learn_ratings": "doc_id bigint, role string, rate double, predicted_rate double",
    "link_depths": "url string, depth int, parent_url string",
    "lost_subtrees": (
        "stage string, url string, country string, city string, cause string, known_hotels bigint"
    ),
    "orphan_pages": "stage string, url string, fetched_at timestamp, listed boolean",
    "partition_sizes": "frontier string, phase string, partition_id int, rows bigint",
    "publish_to_servers": "target string, requests bigint, records bigint, rejected bigint",
    "rebalance_frontier": (
        "country string, city string, name string, url string, worker int, worker_rows bigint"
    ),
    "retire_delisted_hotels": (
        "url string, country string, city string, verdict string, docs_kept bigint, "
        "docs_archived bigint"
    ),
    "score_segments": "doc_id bigint, segment int, distance double",
    "select_elements": (
        "selector string, url string, pos int, tag string, lead_text string, text string, "
        "attrs array<string>"
    ),
    "select_foreign_elements": "page_id bigint, selector string, pos int, text string, href string",
    "selector_drift": (
        "selector string, day date, responses bigint, matched bigint, share double, "
        "earlier_share double"
    ),
    "similar_hotels": "doc_id bigint, rank int, similar_doc_id bigint, similarity double",
    "stage_counts": "chunk int, countries bigint, cities bigint, hotel_links bigint",
    "stream_hotel_details": (
        "url string, fetch_id bigint, fetched_at timestamp, page_status string, latitude double, "
        "longitude double, rate double, address string, pictures array<string>, "
        "description string, reviews_url string, price string"
    ),
    "stream_review_join": (
        "fetch_id bigint, url string, reviews_url string, review_fetch_id bigint, "
        "review_status string, review_total double, hotel_clean double"
    ),
    "upsert_crawl": (
        "country string, city string, name string, url string, latitude float, longitude float, "
        "rate float, address string, pictures array<string>, description string, "
        "reviews_url string, hotel_clean float, hotel_comfort float, hotel_location float, "
        "hotel_services float, hotel_staff float, hotel_value float, hotel_wifi float, "
        "price string, action string"
    ),
}


def run(job: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
    """Run a job and validate the names, order and types of its output columns."""
    result_df = job(*args, **kwargs)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[job.__name__]
    return result_df
