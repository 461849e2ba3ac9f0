"""Test HTTP jobs against an in-process mock server, using fake hosts and credentials."""

import io
import json
import sys
import uuid
from email.message import Message
from functools import partial
from pathlib import Path
from urllib.request import BaseHandler
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle

from stayatlas.plans.activity import chunk_progress
from stayatlas.plans.crawl import crawl_and_load, crawl_live_site
from stayatlas.plans.publish import publish_to_servers
from stayatlas.plans.search import search_top_hotels
from stayatlas.site_profile import SITE_PREFIX
from stayatlas.sources.http import HttpClient, web_opener
from stayatlas.sources.inputs import read_input
from tests.support.jobs import run
from tests.support.odd_rows import hotel_page, link_list, review_page, root_page
from tests.support.tables import at, doc, write_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MockHttpServer(BaseHandler):
    """Serve scripted responses, time out on unknown paths, and log every request to a directory."""

    handler_order = 0

    def __init__(self, script: dict, journal: Path):
        self._script, self._journal = script, journal

    def https_open(self, request):
        body = (request.data or b"").decode()
        entry = {"url": request.full_url, "body": body, **dict(request.header_items())}
        (self._journal / f"{uuid.uuid4().hex}.json").write_text(json.dumps(entry))
        if request.selector not in self._script:
            raise TimeoutError("timed out")
        status, text, *header_items = self._script[request.selector]
        headers = Message()
        for name, value in header_items:
            headers[name] = value
        content = io.BytesIO(text.encode(headers.get_content_charset("utf-8")))
        response = addinfourl(content, headers, request.full_url, status)
        response.msg = ""
        return response


def _make_opener(script: dict, journal: Path):
    opener = web_opener()
    opener.add_handler(MockHttpServer(script, journal))
    return opener


def make_client(script: dict, journal: Path) -> HttpClient:
    return HttpClient(
        attempts=2,
        backoff_seconds=0,
        make_opener=partial(_make_opener, script, journal),
    )


def read_logged_requests(journal: Path) -> list[dict]:
    entries = (json.loads(path.read_text()) for path in journal.glob("*.json"))
    return sorted(entries, key=lambda entry: entry["url"])


def test_live_crawl_can_be_loaded_and_searched(spark, tmp_path):
    countries = [
        (href, "Land") for href in ("/a", "/a", "/busy", "/slow", ".other.example/")
    ]
    latin1_header = ("Content-Type", "text/html; charset=latin-1")
    script = {
        "/": (200, root_page(countries)),
        "/busy": (503, "later"),
        "/a": (200, link_list("cities", {"/città": "Città"}), latin1_header),
        "/citt%C3%A0": (200, link_list("hotels", {"/h.en-gb": "Inn", "/gone": "Gone"})),
        "/gone": (404, "no"),
        "/h.en-us": (200, hotel_page(reviews="/r")),
        "/r": (200, review_page()),
    }
    out_dir = str(tmp_path / "out")
    client = make_client(script, tmp_path)
    for _ in range(2):
        result = run(
            crawl_live_site,
            spark,
            out_dir,
            SITE_PREFIX,
            out_dir,
            "/",
            2,
            1000.0,
            client,
        )
    statuses = {
        row.url.removeprefix(SITE_PREFIX): row.status for row in result.collect()
    }
    failures = {"/busy": 503, "/gone": 404, "/slow": None, ".other.example/": None}
    assert (
        statuses
        == dict.fromkeys(["/", "/a", "/città", "/h.en-us", "/r"], 200) | failures
    )

    logged_requests = read_logged_requests(tmp_path)
    paths = [entry["url"].removeprefix(SITE_PREFIX) for entry in logged_requests]
    assert paths == sorted([*script, "/busy", "/slow", "/slow"])
    assert {entry["Accept-encoding"] for entry in logged_requests} == {"identity"}

    errors = {row.error for row in read_input(spark, out_dir, "fetches").collect()}
    assert errors == {None, "TimeoutError: timed out", "outside the site"}

    run(crawl_and_load, spark, out_dir, out_dir=out_dir)
    hits = search_top_hotels(spark, out_dir, "inn")
    assert hits.select("city", "hotel_clean").collect() == [("Città", 9.0)] * 2
    assert [row.hotel_pages for row in chunk_progress(spark, out_dir).collect()] == [2]


def test_credentials_do_not_leak_via_redirect_or_repr(tmp_path):
    script = {
        "/old": (302, "", ("Location", "https://other.example/new")),
        "/new": (200, "here"),
    }
    client = make_client(script, tmp_path).authorized("Basic made-up")
    assert client.connect()("https://stay.example/old").body == "here"
    assert [entry.get("Authorization") for entry in read_logged_requests(tmp_path)] == [
        None,
        "Basic made-up",
    ]
    assert "made-up" not in repr(client)


def test_file_urls_are_rejected():
    response = HttpClient(attempts=1).connect()(Path(__file__).as_uri())
    assert response.body is None and "unknown url type" in response.error


@pytest.mark.parametrize(
    ("item", "status", "rejected"), [({}, 204, 0), ({"error": "no"}, 401, 1)]
)
def test_publish_to_servers(spark, tmp_path, item, status, rejected):
    point = {
        "point_id": 1,
        "run_id": 3,
        "ts": at(0.5),
        "metric": "odd, name",
        "value": 2,
    }
    data_dir = write_tables(
        tmp_path / "in",
        hotel_docs=[doc(7, name="A\nB", rate=float("nan"))],
        activity_points=[point, point, point | {"point_id": 2}],
    )
    secrets_path = tmp_path / "secrets.txt"
    secrets_path.write_text(json.dumps({"search": "Basic made-up"}))
    script = {
        "/_bulk": (200, json.dumps({"items": [{"index": item}]})),
        "/write": (status, ""),
    }
    urls = "https://search.example/_bulk", "https://series.example/write"
    client = make_client(script, tmp_path)
    totals = run(
        publish_to_servers, spark, data_dir, *urls, str(secrets_path), client=client
    )
    assert sorted(totals.collect()) == [
        ("search", 1, 1, rejected),
        ("series", 1, 1, rejected),
    ]
    search_request, series_request = read_logged_requests(tmp_path)
    assert (
        search_request["body"] == '{"index":{"_id":"7"}}\n{"name":"A\\nB","url":"u7"}\n'
    )
    assert (
        series_request["body"]
        == "crawl_activity,run_id=3 odd\\,\\ name=4 1712361000500000000\n"
    )
    assert (search_request["Authorization"], series_request.get("Authorization")) == (
        "Basic made-up",
        None,
    )


def test_publish_can_retry_only_rejected_records(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", hotel_docs=[doc(1), doc(2), doc(3)])
    urls = "https://search.example/_bulk", "https://series.example/write"

    def publish(items: list[dict], **options):
        response_body = json.dumps({"items": [{"index": item} for item in items]})
        client = make_client({"/_bulk": (200, response_body)}, tmp_path)
        options |= {"out_dir": str(tmp_path / "out"), "client": client}
        return run(publish_to_servers, spark, data_dir, *urls, **options).collect()

    assert publish([{}, {"error": "busy"}, {}], connections=1) == [("search", 1, 3, 1)]
    assert publish([{}], only_rejected=True) == [("search", 1, 1, 0)]
    bodies = [entry["body"] for entry in read_logged_requests(tmp_path)]
    assert '{"index":{"_id":"2"}}\n{"url":"u2"}\n' in bodies
