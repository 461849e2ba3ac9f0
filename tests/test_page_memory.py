"""Tests for parsing many pages with bounded memory. The pages are synthetic."""

import pyarrow as pa

from stayatlas.operators.elements import explode_elements, match_selectors
from stayatlas.plans.pages import select_foreign_elements
from tests.support.long_pages import PADDING, NUM_PAGES, fail_on_large_batches
from tests.support.memory import measure_peak_memory
from tests.support.tables import write_tables


def test_task_deserializes_arrow_batch_incrementally(spark, monkeypatch):
    pages = spark.createDataFrame([], "page_id long, html string")
    monkeypatch.setattr(type(pages), "mapInArrow", lambda _, func, schema: func)
    map_func = match_selectors(pages, {"text": "p"})
    texts = [f"{n} {'word ' * 1000}" for n in range(4000)]
    bodies = [f"<p>{text}" for text in texts]
    batch = pa.record_batch(
        {"page_id": range(4000), "html": bodies, "_kind": [""] * 4000}
    )
    output_batches, peak_bytes = measure_peak_memory(
        lambda: list(map_func(iter([batch])))
    )
    rows = pa.Table.from_batches(output_batches).to_pylist(maps_as_pydicts="strict")
    actual = [(row["page_id"], row["matches"]["text"][0]["text"]) for row in rows]
    assert actual == list(enumerate(texts))
    assert peak_bytes < batch.nbytes / 4


def test_long_empty_and_duplicate_pages_are_fully_parsed(spark):
    texts = ["a" * 2_000_000, "", "é", "b" * 700_000, "é", "b" * 700_000, "last"]
    rows = [(n, ([str(n)] * n,), f"<p>{text}") for n, text in enumerate(texts)]
    pages = spark.createDataFrame(
        rows, "id long, kept struct<tags: array<string>>, html string"
    )
    elements = explode_elements(
        match_selectors(pages.coalesce(1), {"text": "p"}), "id", "kept"
    )
    assert elements.select("id", "kept.tags", "text").collect() == [
        (n, [str(n)] * n, text) for n, text in enumerate(texts)
    ]


def test_foreign_pages_are_processed_in_small_batches(spark, tmp_path, monkeypatch):
    fail_on_large_batches(spark, monkeypatch)
    pages = [
        {"page_id": n, "html": f"{PADDING}<nav><a href=/{n}>Go"}
        for n in range(NUM_PAGES)
    ]
    elements = select_foreign_elements(spark, write_tables(tmp_path, pages=pages))
    assert sorted(elements.collect()) == [
        (n, "nav_link", 0, "Go", f"/{n}") for n in range(NUM_PAGES)
    ]
