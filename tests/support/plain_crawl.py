"""Plain-Python reference crawl built on the standard library's HTML parser, used to verify jobs."""

import re
from collections.abc import Iterator
from functools import cache, cached_property
from html.parser import HTMLParser

import numpy as np

from stayatlas.schemas import SCORES
from stayatlas.site_profile import SITE_PREFIX

DETAIL_FIELDS = (
    "latitude longitude rate address pictures description reviews_url price".split()
)


class Node:
    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.content = []
        self.previous = parent and next(reversed(parent.children()), None)

    def children(self) -> list["Node"]:
        return [part for part in self.content if isinstance(part, Node)]

    def descendants(self) -> Iterator["Node"]:
        for child in self.children():
            yield child
            yield from child.descendants()

    def ancestors(self) -> list["Node"]:
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def is_a(self, tag: str | None, class_name: str) -> bool:
        return (
            tag in (None, self.tag)
            and class_name in self.attrs.get("class", "").split()
        )

    @property
    def lead_text(self) -> str | None:
        return (
            self.content[0]
            if self.content and isinstance(self.content[0], str)
            else None
        )

    @property
    def text(self) -> str:
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            part.text if isinstance(part, Node) else part or "" for part in self.content
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.node = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        if tag in ("li", "a"):
            self.handle_endtag(tag)
        if tag in ("p", "div", "ul", "h3", "footer"):
            self.handle_endtag("p")
        child = Node(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.node
        )
        self.node.content.append(child)
        if tag not in ("meta", "link", "img", "br"):
            self.node = child

    def handle_endtag(self, tag):
        block, link = self.node, self.node.parent
        if tag == "a" and block.tag == "nav" and link.tag == "a":
            # HTML5 moves the open block out of the link and wraps its content in a copy of the link.
            link.content.pop()
            self.node = Node(block.tag, block.attrs, link.parent)
            link.parent.content.append(self.node)
            block.tag, block.attrs, block.parent = link.tag, link.attrs, self.node
            self.node.content.append(block)
            return
        matching_open_nodes = (
            node for node in (self.node, *self.node.ancestors()) if node.tag == tag
        )
        self.node = next((node.parent for node in matching_open_nodes), self.node)

    def handle_data(self, data):
        self.node.content.append(data)

    def handle_comment(self, data):
        self.node.content.append(None)


@cache
def _parse_nodes(html: str) -> list[Node]:
    builder = _TreeBuilder()
    builder.feed(re.sub(r"</?[A-Za-z][^>]*\Z", "", html))
    builder.close()
    return list(builder.root.descendants())


def _is_listed_under(node: Node, anchor_name: str) -> bool:
    for block in node.ancestors():
        heading = block.previous
        if (
            block.is_a(None, "general")
            and heading
            and heading.tag == "h3"
            and heading.previous
        ):
            if heading.previous.attrs.get("name") == anchor_name:
                return node.tag == "a"
    return False


def _has_ancestor(node: Node, tag: str) -> bool:
    return any(ancestor.tag == tag for ancestor in node.ancestors())


SELECTORS = {
    "country_link": lambda n: n.is_a("a", "dest-sitemap__country-anchor"),
    "city_link": lambda n: _is_listed_under(n, "cities"),
    "hotel_link": lambda n: _is_listed_under(n, "hotels"),
    "rating": lambda n: (
        n.is_a("span", "average")
        or n.is_a("span", "js--hp-scorecard-scoreval")
        or n.attrs.get("itemprop") == "ratingValue"
    ),
    "address": lambda n: n.is_a("span", "hp_address_subtitle"),
    "description": lambda n: n.is_a("div", "hotel_description_wrapper_exp"),
    "reviews_link": lambda n: n.is_a("a", "show_all_reviews_btn"),
    "review_total": lambda n: (
        n.is_a("div", "review_list_score")
        and n.attrs.get("id") == "review_list_main_score"
    ),
    "score_breakdown": lambda n: (
        n.tag == "ul" and n.attrs.get("id") == "review_list_score_breakdown"
    ),
    "unsupported": lambda n: False,
    "anchor": lambda n: n.tag == "a",
    "nav_link": lambda n: n.tag == "a" and _has_ancestor(n, "nav"),
    "heading": lambda n: n.tag == "h1" and _has_ancestor(n, "article"),
}


def find(html: str | None, selector: str) -> list[Node]:
    return list(filter(SELECTORS[selector], _parse_nodes(html or "")))


def links(html: str | None, selector: str) -> list[tuple[str | None, str]]:
    anchors = [node for node in find(html, selector) if "href" in node.attrs]
    return [(node.lead_text, SITE_PREFIX + node.attrs["href"]) for node in anchors]


def _parse_decimal(text: str | None) -> float | None:
    decimal_match = re.fullmatch(
        r"\s*-?([0-9]+\.?[0-9]*|\.[0-9]+)\s*", text or "", re.ASCII
    )
    return float(text) if decimal_match else None


def parse_hotel_details(html: str | None) -> dict:
    if html is None:
        return dict.fromkeys(DETAIL_FIELDS) | {"page_status": "fetch_failed"}
    numeric_values = {}
    for name in ("latitude", "longitude"):
        if coord_match := re.search(
            rf"booking\.env\.b_map_center_{name} = ([-.0-9]+)", html
        ):
            numeric_values[name] = _parse_decimal(coord_match[1])
    if len(ratings := find(html, "rating")) > 1:
        numeric_values["rate"] = _parse_decimal(ratings[0].lead_text)
    descriptions, review_links, addresses = (
        find(html, s) for s in ("description", "reviews_link", "address")
    )
    if (
        None in numeric_values.values()
        or not descriptions
        or not review_links
        or "href" not in review_links[0].attrs
    ):
        return dict.fromkeys(DETAIL_FIELDS) | {"page_status": "parse_failed"}
    large_picture_pattern = r"""https://[a-z0-9.-]+\.img\.example/images/hotel/max1024x768/[^\s"'<>]+\.jpg"""
    price_match = re.search("start at U*S*(.+?) .+", html)
    return {
        **dict.fromkeys(DETAIL_FIELDS),
        **numeric_values,
        "page_status": "ok",
        "address": addresses[0].lead_text if addresses else "",
        "pictures": sorted(set(re.findall(large_picture_pattern, html))),
        "description": descriptions[0].text,
        "reviews_url": SITE_PREFIX + review_links[0].attrs["href"],
        "price": price_match and f"From {price_match[1]}",
    }


def parse_review_scores(html: str | None) -> dict:
    totals = find(html, "review_total")
    breakdowns = find(html, "score_breakdown")
    if not (totals and totals[0].lead_text and breakdowns):
        status = "fetch_failed" if html is None else "parse_failed"
        return dict.fromkeys(("review_total", *SCORES)) | {"review_status": status}
    return {
        "review_status": "ok",
        "review_total": _parse_decimal(totals[0].lead_text.replace("\n", "")),
        **{
            name: _parse_decimal(breakdowns[0].attrs.get(f"data-{name}"))
            for name in SCORES
        },
    }


def _encode_sentinels(record: dict) -> dict:
    numeric_fields = ("latitude", "longitude", "rate", *SCORES)
    encoded = record | {name: -1 for name in numeric_fields if record[name] is None}
    if record["review_status"] != "ok":
        encoded |= dict.fromkeys(SCORES, -2)
    if record["review_status"] == "parse_failed":
        encoded["hotel_clean"] = -3
    if record["page_status"] != "ok":
        encoded |= dict.fromkeys(numeric_fields[:3], 0) | {"url": "#", "pictures": []}
        encoded |= dict.fromkeys(("address", "description", "reviews_url"), "")
    if record["page_status"] == "parse_failed":
        encoded["hotel_clean"] = -4
    float32_values = {name: float(np.float32(encoded[name])) for name in numeric_fields}
    return encoded | float32_values | {"price": record["price"] or "N/A"}


class ReferenceCrawl:
    def __init__(self, fetches: list[dict]):
        deduped_fetches = {row["fetch_id"]: row for row in fetches}.values()
        self.fetches = sorted(
            deduped_fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])
        )
        self.pages = {
            (r["stage"], r["url"]): r for r in self.fetches if r["html"] is not None
        }

    def html(self, stage: str, url: str) -> str | None:
        return self.pages.get((stage, url), {}).get("html")

    def pages_of(self, stage: str) -> list[dict]:
        return [page for page in self.pages.values() if page["stage"] == stage]

    @cached_property
    def countries(self) -> list[dict]:
        return [
            {
                "root_url": page["url"],
                "country_pos": pos,
                "chunk": pos // 9,
                "country": label and re.sub("[^A-Za-z0-9_]+", "_", label),
                "url": url,
            }
            for page in self.pages_of("WORLD")
            for pos, (label, url) in enumerate(links(page["html"], "country_link"))
        ]

    @cached_property
    def cities(self) -> list[dict]:
        return [
            country | {"country_url": country["url"], "city": label, "url": url}
            for country in self.countries
            for label, url in links(self.html("COUNTRIES", country["url"]), "city_link")
        ]

    @cached_property
    def hotel_links(self) -> list[dict]:
        return [
            city
            | {"name": label, "url": url, "fetch_url": url.replace("en-gb", "en-us")}
            for city in self.cities
            for label, url in links(self.html("CITIES", city["url"]), "hotel_link")
        ]

    @cached_property
    def typed_records(self) -> list[dict]:
        records = []
        for link in self.hotel_links:
            details = parse_hotel_details(self.html("HOTELS", link["fetch_url"]))
            scores = parse_review_scores(self.html("REVIEWS", details["reviews_url"]))
            if details["page_status"] != "ok":
                scores["review_status"] = None
            records.append(link | details | scores)
        return records

    @cached_property
    def coded_records(self) -> list[dict]:
        return list(map(_encode_sentinels, self.typed_records))

    @cached_property
    def requested(self) -> dict[tuple[str, str], int | None]:
        """Map each (stage, url) that the crawl requests to its lowest chunk number."""
        min_chunks = {
            ("WORLD", row["url"]): None
            for row in self.fetches
            if row["stage"] == "WORLD"
        }
        for stage, rows, url_column in (
            ("COUNTRIES", self.countries, "url"),
            ("CITIES", self.cities, "url"),
            ("HOTELS", self.hotel_links, "fetch_url"),
            ("REVIEWS", self.typed_records, "reviews_url"),
        ):
            for row in sorted(rows, key=lambda row: -row["chunk"]):
                if row[url_column] is not None:
                    min_chunks[stage, row[url_column]] = row["chunk"]
        return min_chunks
