"""HTTP sinks: docs go to a search server's bulk API, activity to a time-series line protocol API.

Both writes are idempotent. Resending a row overwrites the earlier copy, so task retries and job
reruns create no duplicates.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from stayatlas.operators.documents import document_fields
from stayatlas.schemas import INT, LONG, STRING, build_schema
from stayatlas.sources.http import DEFAULT_CLIENT, FetchResult, HttpClient

Keys = list[str]

_SEND_RESULT_SCHEMA = build_schema(
    records=LONG, rejected=ArrayType(STRING), status=INT, error=STRING
)


@dataclass(frozen=True)
class Server:
    """An endpoint that accepts POST requests of about ``request_bytes`` each.

    Each task sends its own partition. Set ``connections`` to limit the number of concurrent tasks.
    """

    url: str
    client: HttpClient = DEFAULT_CLIENT
    connections: int | None = None
    request_bytes: int = 1 << 20


def bulk_actions(docs: DataFrame) -> DataFrame:
    """Build a ``key`` and ``payload`` per doc: an index action with its ID, then its fields."""
    action = F.format_string('{"index":{"_id":"%d"}}\n', "doc_id")
    payload = F.concat(action, F.to_json(F.struct(*document_fields())))
    return docs.select(
        F.col("doc_id").cast("string").alias("key"), payload.alias("payload")
    )


def protocol_lines(points: DataFrame, measurement: str = "crawl_activity") -> DataFrame:
    """Build a ``key`` and line protocol ``payload`` per run, metric and timestamp.

    Values are summed first because the server keeps only one value for each combination.
    """
    deduplicated = points.select(
        "point_id", "run_id", "metric", "ts", "value"
    ).distinct()
    totals = deduplicated.groupBy("run_id", "metric", "ts").agg(
        F.sum("value").alias("pages")
    )
    sanitized_metric = F.regexp_replace("metric", r"[\r\n]|\A\z", "_")
    field_key = F.regexp_replace(sanitized_metric, r"[,= \\]", r"\\$0")
    format_args = F.lit(measurement), "run_id", field_key, "pages", F.unix_micros("ts")
    return totals.select(
        F.concat_ws(" ", "run_id", F.unix_micros("ts"), "metric").alias("key"),
        F.format_string("%s,run_id=%d %s=%d %d000", *format_args).alias("payload"),
    )


def send_documents(actions: DataFrame, server: Server) -> DataFrame:
    """Send the output of `bulk_actions`, returning one row per request with its ``rejected`` keys.

    Requests are sent every time the result is evaluated, so materialize it.
    """
    return _post_payloads(actions, server, "application/x-ndjson", _parse_rejected_keys)


def send_activity(lines: DataFrame, server: Server) -> DataFrame:
    """Send the output of `protocol_lines`; otherwise the same as `send_documents`."""
    return _post_payloads(lines, server, "text/plain; charset=utf-8", lambda *_: [])


def _parse_rejected_keys(answer: FetchResult, keys: Keys) -> Keys:
    """Return the keys of failed docs, or all keys if the response is malformed.

    A bulk request returns a success status even when individual docs fail.
    """
    try:
        results = zip(keys, json.loads(answer.body)["items"], strict=True)
        return [key for key, item in results if "error" in item["index"]]
    except (ValueError, KeyError, TypeError):
        return keys


def _batch_payloads(
    rows: Iterable[dict], target_bytes: int
) -> Iterator[tuple[Keys, bytes]]:
    keys, body = [], bytearray()
    for row in rows:
        keys.append(row["key"])
        body += f"{row['payload']}\n".encode()
        if len(body) >= target_bytes:
            yield keys, bytes(body)
            keys, body = [], bytearray()
    if keys:
        yield keys, bytes(body)


def _post_payloads(
    payloads: DataFrame,
    server: Server,
    content_type: str,
    parse_rejected: Callable[[FetchResult, Keys], Keys],
) -> DataFrame:
    arrow_schema = to_arrow_schema(_SEND_RESULT_SCHEMA)

    def post_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = server.client.connect()
        rows = (row for batch in batches for row in batch.to_pylist())
        for keys, body in _batch_payloads(rows, server.request_bytes):
            response = send(server.url, body, content_type)
            is_success = response.status is not None and 200 <= response.status <= 299
            result = {
                "records": len(keys),
                "rejected": parse_rejected(response, keys) if is_success else keys,
                "status": response.status,
                "error": response.error,
            }
            yield pa.RecordBatch.from_pylist([result], arrow_schema)

    coalesced = (
        payloads.coalesce(server.connections) if server.connections else payloads
    )
    return coalesced.mapInArrow(post_partition, _SEND_RESULT_SCHEMA)
