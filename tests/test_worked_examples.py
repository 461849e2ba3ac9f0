"""Small test cases with hand-computed expected results, using synthetic pages."""

import pytest
from pyspark.sql import functions as F

from stayatlas.concurrency import together
from stayatlas.operators import cards
from stayatlas.operators.directory import Directory
from stayatlas.operators.extraction import extract_pages
from stayatlas.operators.records import encode_sentinels
from tests.support.odd_rows import hotel_page, link_list, review_page, root_page
from tests.support.tables import doc, make_fetch, make_input_df


def make_docs_df(spark, field: str, values):
    return make_input_df(
        spark,
        "hotel_docs",
        [doc(i, **{field: value}) for i, value in enumerate(values)],
    )


def test_converts_rating_to_star_counts(spark):
    cases = dict.fromkeys([None, float("nan"), -1, 0], (0, 0, 5))
    cases |= {
        0.5: (0, 1, 4),
        7.4: (3, 1, 1),
        8.4: (4, 0, 1),
        8.5: (4, 1, 0),
        9.5: (5, 0, 0),
    }
    rows = sorted(cards.result_cards(make_docs_df(spark, "rate", cases)).collect())
    assert [(r.stars_full, r.stars_half, r.stars_empty) for r in rows] == list(
        cases.values()
    )


def test_gallery_skips_missing_pictures_and_preserves_positions(spark):
    gallery_df = cards.picture_gallery(
        make_docs_df(spark, "pictures", [["a", "#", "", None, "b"], None])
    )
    assert sorted(gallery_df.collect()) == [(0, 1, "a", "1 / 5"), (0, 5, "b", "5 / 5")]


def test_formats_descriptions_as_html(spark):
    cases = {
        None: None,
        " \n": "",
        "\nA & <B>\n\nC\n": "A &amp; &lt;B&gt;<br />C",
        "A\nWe speak your language!\nHotel Chain\n:\nZ": (
            "A<br /><br />We speak your language!<br />Hotel Chain: Z"
        ),
    }
    result_df = cards.format_descriptions(make_docs_df(spark, "description", cases))
    assert [html for _, html in sorted(result_df.collect())] == list(cases.values())


def test_extracts_price_labels(spark):
    cases = {
        "start at US$120 per night": "From $120",
        "start at USD 120 a night": "From D",
        "start at € 95 a night": "From €",
        "start at US$120\nper night": None,
    }
    rows = [
        make_fetch(i, "HOTELS", f"/{i}", hotel_page(more=text))
        for i, text in enumerate(cases)
    ]
    pages_df = extract_pages(make_input_df(spark, "fetches", rows), ["HOTELS"]).orderBy(
        "fetch_id"
    )
    assert [page.details["values"].price for page in pages_df.collect()] == list(
        cases.values()
    )


def test_encodes_sentinel_values_for_each_failure_type(spark):
    hotel_pages = {
        "good": hotel_page(reviews="/good"),
        "no reviews": hotel_page(reviews="/missing"),
        "odd reviews": hotel_page(reviews="/odd"),
        "odd page": hotel_page(latitude="1.2.3"),
        "no page": None,
    }
    pages = [
        ("WORLD", "/", root_page([("/land", "Côte d'Ivoire (CI)")])),
        ("COUNTRIES", "/land", link_list("cities", {"/town": "Old <b>Town</b>"})),
        (
            "CITIES",
            "/town",
            link_list("hotels", {f"/{name}.en-gb": name for name in hotel_pages}),
        ),
        *(("HOTELS", f"/{name}.en-us", html) for name, html in hotel_pages.items()),
        ("REVIEWS", "/good", review_page(clean="9")),
        ("REVIEWS", "/odd", review_page(total="")),
    ]
    fetches_df = make_input_df(
        spark, "fetches", [make_fetch(i, *page) for i, page in enumerate(pages)]
    )
    records = encode_sentinels(Directory.read(fetches_df).records).collect()
    assert {(r.country, r.city) for r in records} == {("C_te_d_Ivoire_CI_", "Old ")}
    assert {
        r.name: (r.url == "#", r.longitude, r.hotel_clean, r.hotel_staff)
        for r in records
    } == {
        "good": (False, -1, 9, -1),
        "no reviews": (False, -1, -2, -2),
        "odd reviews": (False, -1, -3, -2),
        "odd page": (True, 0, -4, -2),
        "no page": (True, 0, -2, -2),
    }


def test_concurrent_actions_all_finish_before_error_propagates(spark):
    totals = []

    def compute_total() -> None:
        totals.append(spark.range(5).agg(F.sum("id")).first()[0])

    with pytest.raises(ZeroDivisionError):
        together(spark, lambda: 1 / 0, compute_total)
    assert totals == [10]
