"""Transports that map a DataFrame of requests to a DataFrame of responses.

A transport takes rows of ``stage``, ``url`` and ``chunk`` and returns one row per request, with the
`FETCH_RESULT_SCHEMA` columns added. Failed requests have an ``error`` and null ``html``.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayatlas.operators.groups import latest
from stayatlas.schemas import INT, STRING, TIMESTAMP, build_schema
from stayatlas.sources.http import DEFAULT_CLIENT, FetchResult, HttpClient

Transport = Callable[[str, DataFrame], DataFrame]

FETCH_RESULT_SCHEMA = build_schema(
    fetched_at=TIMESTAMP, status=INT, error=STRING, elapsed_ms=INT, html=STRING
)
_RESPONSES_PER_BATCH = 100


@dataclass(frozen=True)
class RecordedTransport:
    """Replays each URL's latest successful fetch from a log, falling back to its latest failure."""

    fetches: DataFrame

    def __call__(self, stage: str, requests: DataFrame) -> DataFrame:
        log = self.fetches.where(F.col("stage") == stage).select(
            "url", "fetch_id", *FETCH_RESULT_SCHEMA.names
        )
        failed = F.col("html").isNull()
        responses = latest(log, ["url"], [~failed, "fetched_at", "fetch_id"]).drop(
            "fetch_id"
        )
        return requests.join(responses.hint("merge"), "url", "left").withColumns(
            {
                "fetched_at": F.coalesce("fetched_at", F.current_timestamp()),
                "status": F.when(~failed, F.col("status")),
                "error": F.when(failed, F.coalesce("error", F.lit("not recorded"))),
            }
        )


@dataclass(frozen=True)
class HttpTransport:
    """Fetches over HTTP with ``workers`` tasks, rate limited to ``requests_per_second`` in total.

    Only URLs under ``site_prefix`` are requested. A retried task resends its requests.
    """

    site_prefix: str
    client: HttpClient = DEFAULT_CLIENT
    workers: int = 128
    requests_per_second: float = 50.0

    def __call__(self, stage: str, requests: DataFrame) -> DataFrame:
        schema = StructType([*requests.schema, *FETCH_RESULT_SCHEMA])
        arrow_schema = to_arrow_schema(schema)
        base_url = self.site_prefix.rstrip("/") + "/"
        client = self.client
        min_interval = self.workers / self.requests_per_second

        def fetch(send: Callable[[str], FetchResult], request: dict) -> dict:
            start_time, url = time.monotonic(), request["url"]
            response = (
                send(url)
                if f"{url}/".startswith(base_url)
                else FetchResult(error="outside the site")
            )
            elapsed = time.monotonic() - start_time
            result = request | {
                "fetched_at": datetime.now(UTC),
                "status": response.status,
                "error": response.error,
                "elapsed_ms": int(elapsed * 1000),
                "html": response.body,
            }
            if elapsed < min_interval:
                time.sleep(min_interval - elapsed)
            return result

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            send = client.connect()
            for batch in batches:
                for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    rows = batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        [fetch(send, row) for row in rows], arrow_schema
                    )

        # An explicit partition count stops AQE from coalescing these small but slow partitions.
        return requests.repartition(self.workers, "url").mapInArrow(
            fetch_partition, schema
        )
