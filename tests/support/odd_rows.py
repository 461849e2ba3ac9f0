"""Edge-case rows for every input table: hot keys, ties, boundary values, nulls, NaN and infinity.

All data is synthetic, including the malformed pages, requests and documents. IDs are negative,
so the rows can be combined with any supplied table.
"""

import json
from itertools import count
from random import Random

from stayatlas.schemas import SCORES
from tests.support.tables import at, make_fetch

NAN, INFINITY = float("nan"), float("inf")
WORDS = "spa pool garden Inn quiet Averlo CAFÉ cafe 森川月 free_wifi m² 𝔞𝔟𝔠𝔡 hotel motel x".split()
RATINGS = [
    *(None, NAN, INFINITY, -4, -3, -2, -1, -0.5),
    *(0, 0.5, 7.5, 7.5, 8.4, 8.5, 10, 10.5, 83, 3e30),
]
PRICES = [
    *(
        None,
        "",
        "N/A",
        "From €",
        "From $0",
        "From $007",
        "From $1,25",
        "From $1234567890",
    ),
    *(
        "From $80",
        "From $80",
        "From $95",
        "From $1,250",
        "From $999,999,999",
        "From $80\n",
    ),
]
PLACES = [
    *(
        (90, 0),
        (90, 77),
        (-90, 180),
        (0, 180),
        (0, -180),
        (0, 179.999),
        (0, 0),
        (-0.0, 0),
    ),
    *(
        (-1, 5),
        (5, -1),
        (91, 0),
        (0, 181),
        (NAN, 1),
        (None, 1),
        (23.7, 41.3),
        (89.999, -120),
    ),
]
PICTURES = [
    None,
    [],
    [None],
    ["#", ""],
    ["a", "#", "", None, "b"],
    ["b", "a", "a"],
    ["a", "b"],
]
DESCRIPTIONS = [
    *(None, "", " \n\u00a0\ufeff", "?!", "\nA\n\nB\r\n \nC <br /><br /> &amp;\u2003\n"),
    "A\nWe speak your language!\n\nHotel Chain\n:\nZ\nHotel Chain\n:\nWe speak your language!",
    'Hotel Chain\n:\nZ "quoted" \\ \u2028 😀',
    "spa " * 3000 + "lastword",
]


def _generate_text(rng: Random, max_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(0, max_words)))


def generate_edge_case_docs(rng: Random) -> list[dict]:
    docs = []
    for n in range(1, 451):
        clustered_coords = (
            41.3 + rng.randint(0, 12) / 900,
            23.7 + rng.randint(0, 3) / 300,
        )
        latitude, longitude = rng.choice(
            [clustered_coords, clustered_coords, (41.3, 23.7), rng.choice(PLACES)]
        )
        regular_url = f"odd/{rng.randint(1, 160)}"
        shared_pictures = [f"p{rng.randint(1, 120)}" for _ in range(2)]
        docs.append(
            {
                "doc_id": -n,
                "run_id": rng.choice([2, 3, 5, 9]),
                "stored_at": at(rng.choice([0, 0, 60, 86_400])),
                "country": rng.choice(["Hot", "Hot", "Hot", "Kühl", "", None]),
                "city": rng.choice(["Big", "Big", "Big", "Port Averlo", "", None]),
                "name": rng.choice(
                    [None, " Twin INN\n", "twin, inn", "?", _generate_text(rng, 3)]
                ),
                "url": rng.choice(
                    ["odd/hot"] * 12 + [regular_url] * 21 + ["#", None, ""]
                ),
                "latitude": latitude,
                "longitude": longitude,
                "address": rng.choice([None, "", "\n1 Quay\n"]),
                "pictures": rng.choice([shared_pictures, rng.choice(PICTURES)]),
                "description": rng.choice(
                    [_generate_text(rng, 12), rng.choice(DESCRIPTIONS)]
                ),
                "reviews_url": rng.choice([None, "", "r"]),
                "price": rng.choice(PRICES),
                **{name: rng.choice(RATINGS) for name in ("rate", *SCORES)},
            }
        )
    unchanged_fields = {"url": "odd/steady", "name": None, "rate": NAN, "price": "N/A"}
    return docs + [
        docs[0] | unchanged_fields | {"doc_id": -500 - run_id, "run_id": run_id}
        for run_id in (2, 3, 9)
    ]


def _generate_lines(rng: Random) -> list[dict]:
    valid_docs = [
        {"url": f"odd/{n}", "rate": n % 11, "pictures": ["a", None]} for n in range(30)
    ]
    valid_docs += [
        {"url": "odd/hot", "name": f"n{n}", "extra": {"a": [1]}} for n in range(20)
    ]
    edge_case_docs = [
        {},
        {"url": "#"},
        {"URL": "x"},
        {"rate": "8"},
        {"name": 5},
        {"pictures": [1]},
        [{}],
    ]
    malformed_bodies = [None, "", " ", "null", '{"url":"cut', "{}{}", "{} x"]
    bodies = [*map(json.dumps, valid_docs + edge_case_docs), *malformed_bodies]
    return [
        {"line_id": -n, "sent_at": at(rng.choice([-5, 0, 60, 86_400])), "body": body}
        for n, body in enumerate(bodies, start=1)
    ]


def _points(rng: Random) -> list[dict]:
    metrics = [
        "WORLD",
        "WORLD_chunk1",
        "HOTELS_chunk2",
        "HOTELS_chunk02",
        "HOTELS_chunk10",
        "",
    ]
    metrics += [
        "CITIES_chunk2\n",
        "COUNTRIES_chunk1234567890",
        "hotels_chunk1",
        "CITIES_chunk2",
    ]
    points, elapsed_seconds = [], 0.0
    for n in range(1, 121):
        elapsed_seconds += rng.choice([0, 1, 150, 299.5, 300, 300, 300.000001, 4000])
        point = {
            "point_id": -n,
            "ts": at(elapsed_seconds),
            "metric": rng.choice(metrics),
        }
        points.append(point | {"run_id": 9, "value": rng.choice([1, 0, -2, 7])})
    points.append(points[0] | {"point_id": -200, "run_id": 11, "metric": "junk"})
    points.append(
        points[0] | {"point_id": -201, "run_id": 12, "metric": "CITIES_chunk0"}
    )
    return points + points[::7]


def search_body(text: str | None, **pagination) -> str:
    return json.dumps({**pagination, "query": {"multi_match": {"query": text}}})


def _generate_requests(rng: Random) -> list[dict]:
    pagination_options = [{}] * 8 + [
        {"size": 0},
        {"size": 3},
        {"from": 49, "size": 2},
        {"size": 1100},
    ]
    pagination_options += [
        {"from": 10_000},
        {"from": -1},
        {"size": 10_001},
        {"size": "5"},
        {"size": 5.0},
    ]
    typos = ["", "?!", "hotl", "xotel", "hotell", "hoetl", "cafè", "𝔞𝔟𝔠𝔢", "gard", None]
    requests, elapsed_seconds = [], 590.0
    for n in range(1, 241):
        elapsed_seconds += rng.choice([0, 0.5, 1, 3, 3, 3.000001, 1800, 1800.000001])
        text = rng.choice(
            [_generate_text(rng, 4), _generate_text(rng, 4), rng.choice(typos)]
        )
        body = search_body(text, **rng.choice(pagination_options))
        requests.append(
            {
                "request_id": -n,
                "requested_at": at(elapsed_seconds),
                "visitor_id": rng.choice([-1] * 6 + [-2, None]),
                "method": rng.choice(["POST"] * 20 + ["PUT", "DELETE", "GET", "post"]),
                "path": rng.choice(["/api/_search"] * 20 + ["/api/_search/"]),
                "body": rng.choice(
                    [body] * 20 + [None, body[:-1], body + "]", f"[{body}]"]
                ),
            }
        )
    return requests + requests[::9]


def _generate_views(rng: Random) -> list[dict]:
    views = []
    for n in range(1, 301):
        latitude, longitude = rng.choice(PLACES)
        views.append(
            {
                "view_id": -n,
                "viewed_at": at(rng.choice([0, 599.999999, 600, 90_000])),
                "request_id": rng.choice([None, -rng.randint(1, 260)]),
                "doc_id": rng.choice([None, -7, -7, -rng.randint(1, 480)]),
                "camera_latitude": latitude,
                "camera_longitude": longitude,
                "camera_height": rng.choice(
                    [0, 700, 700, -50, 1e7, None, NAN, INFINITY]
                ),
            }
        )
    return views + views[::11]


def link_list(name: str, links: dict[str, str]) -> str:
    items = "".join(
        f'<li><a href="{href}">{label}</a>' for href, label in links.items()
    )
    return (
        f'<a name="{name}"></a><h3>All</h3><div class="general"><ul>{items}</ul></div>'
    )


def root_page(links: list[tuple[str, str]]) -> str:
    anchor_template = '<a class="dest-sitemap__country-anchor" href="{}">{}</a>'
    return "".join(anchor_template.format(*link) for link in links)


def hotel_page(rate="8.5", latitude="1.5", reviews="/odd/shared", more="") -> str:
    return (
        f"<script>booking.env.b_map_center_latitude = {latitude};</script>"
        f'<span class="average">{rate}</span><b itemprop="ratingValue">1</b>'
        '<div class="hotel_description_wrapper_exp"><div>Caf&eacute;</div><p>spa</div>'
        f'<a class="show_all_reviews_btn" href="{reviews}">Reviews</a>{more}'
    )


def review_page(total="\n8.\n5", clean="9") -> str:
    return (
        f'<div id="review_list_main_score" class="review_list_score">{total}</div>'
        f'<ul id="review_list_score_breakdown" data-hotel_clean="{clean}" DATA-HOTEL_WIFI=" .5 ">'
    )


def _generate_fetches(rng: Random) -> list[dict]:
    picture_url = "https://a.img.example/images/hotel/max1024x768/{}.jpg"
    html_fragments = [
        *("", "start at USD 120 a night", "start at US$120\n", "start at US$9\r x"),
        f'<img src="{picture_url.format("b")}"><img src="{picture_url.format("a")}"> {picture_url.format("b")}',
        '<span class="hp_address_subtitle"><i>hidden</i></span>',
        '<span class="x hp_address_subtitle"> 1 &amp; 2<!-- c --> Quay</span>',
    ]
    countries = [
        (f"/odd/country{n % 4}", name)
        for n, name in enumerate(["Côte d'Or (N)", ""] * 6)
    ]
    cities = {
        "/odd/city0": "Old <b>Town</b>",
        "/odd/city1?a=1&amp;b=2": "<b>x</b>",
        "/gone": "",
    }
    city_list = link_list("cities", cities)
    names = ["", "Inn", "spa"]
    hotels = {f"/hotel/en-gb/odd{n}.en-gb.html": rng.choice(names) for n in range(24)}
    pages = [
        ("WORLD", "/odd/root", root_page(countries)),
        ("WORLD", "/odd/failed-root", None),
        ("COUNTRIES", "/odd/country0", city_list),
        ("COUNTRIES", "/odd/country1", city_list.replace("</h3>", "</h3><p></p>")),
        ("COUNTRIES", "/odd/country2", ""),
        ("COUNTRIES", "/odd/unlinked", link_list("cities", {"/odd/city2": "Lost"})),
        ("CITIES", "/odd/city0", link_list("hotels", hotels)),
        (
            "CITIES",
            "/odd/city1?a=1&b=2",
            link_list("hotels", dict(list(hotels.items())[:3])),
        ),
        (
            "CITIES",
            "/odd/city2",
            link_list("hotels", {"/hotel/en-gb/odd25.en-gb.html": "Far"}),
        ),
        ("REVIEWS", "/odd/city0", '<a href="/odd/unlinked">one url in two stages</a>'),
        ("REVIEWS", "/odd/unreadable", review_page(total="<b>9</b>")),
        ("REVIEWS", "/odd/wordy", review_page("Superb", "8,5")),
    ]
    for number in [*range(2, 28), *range(2, 12)]:
        outgoing_link = (
            f'<a href="/hotel/en-gb/odd{rng.randint(2, 27)}.en-gb.html">next</a>'
        )
        html = hotel_page(
            rng.choice(["8.5"] * 6 + [" 7. ", "8,5", "<i>8</i>", "NaN"]),
            rng.choice(["1.5"] * 6 + ["-200", "1.2.3", "none"]),
            rng.choice(
                ["/odd/shared"] * 4 + ["/odd/unreadable", "/odd/wordy", "/odd/missing"]
            ),
            outgoing_link + rng.choice(html_fragments),
        )
        path = f"/hotel/en-us/odd{number}.en-us.html"
        pages.append(("HOTELS", path, rng.choice([html] * 8 + [None, ""])))
    for number in range(24):
        pages.append(
            ("REVIEWS", "/odd/shared", rng.choice([review_page(clean=number), None]))
        )
    fetch_ids = count(-1, -1)
    time_offsets = [0, 0, 300, 300.000001, 900, 1500]
    rows = [
        make_fetch(
            next(fetch_ids),
            *page,
            rng.choice(time_offsets),
            status=rng.choice([200, 200, 503, None]),
        )
        for page in pages
    ]
    return rows + rows[::5]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    texts = [
        None,
        "",
        "spa spa SPA",
        "x",
        "lastword",
        "𝔞𝔟𝔠𝔡 m²",
        "twin inn",
        " ".join(WORDS),
    ]
    cameras = [(NAN, 0, 0), (0, 0, INFINITY), (91, 0, 0)]
    cameras += [(0, 180, 0), (89.9, 0, -10), (-1, -1, 4e8)]
    bodies = [None, "", "<NAV><A>no href<nav><a href='?a&amp;b'>&lt;x</a>"]
    bodies += ["<article><h1></h1><h1>"]
    return {
        "fetches": _generate_fetches(rng),
        "hotel_docs": generate_edge_case_docs(rng),
        "doc_lines": _generate_lines(rng),
        "activity_points": _points(rng),
        "search_requests": _generate_requests(rng),
        "card_views": _generate_views(rng),
        "saved_queries": [
            {"query_id": -n, "text": text} for n, text in enumerate(texts, start=1)
        ],
        "viewpoints": [
            dict(
                zip(("viewpoint_id", "latitude", "longitude", "height"), (-n, *camera))
            )
            for n, camera in enumerate(cameras, start=1)
        ],
        "page_selectors": [
            {"selector": "unsupported", "stage": "CITIES", "css": "li > a"}
        ],
        "pages": [
            {"page_id": -n, "html": html} for n, html in enumerate(bodies, start=1)
        ],
    }
