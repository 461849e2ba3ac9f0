"""CSS selector matching over a DataFrame of pages; the only step that parses HTML in Python."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from stayatlas.functions.css import compile_selector, select
from stayatlas.functions.dom import parse_elements
from stayatlas.functions.portions import slice_by_size
from stayatlas.operators.batches import limit_arrow_batch_size
from stayatlas.operators.joins import collect_if_small
from stayatlas.schemas import STRING, build_schema

# Maps stage -> selector name -> CSS selector.
Selectors = Mapping[str, Mapping[str, str]]

_ELEMENT_TYPE = build_schema(
    tag=STRING, lead_text=STRING, text=STRING, attrs=MapType(STRING, STRING)
)
_MATCHES_TYPE = MapType(STRING, ArrayType(_ELEMENT_TYPE))
_MAX_SELECTORS = 10_000
# Pages and their matches use several times more memory as Python objects than in an Arrow batch.
_HTML_BYTES_PER_BATCH = 512 << 10


def match_selectors(
    pages: DataFrame, selectors: Mapping[str, str], later_texts: bool = True
) -> DataFrame:
    """Replace ``html`` with ``matches``, a map from selector name to matching elements.

    Each element has ``tag``, ``lead_text``, ``text`` and ``attrs``. Rows with null HTML are
    dropped.

    Unclosed elements nest, so their total text size is quadratic in the page length. Set
    ``later_texts=False`` if only each selector's first match needs ``text``; it is then null for
    the remaining matches.
    """
    return _match(pages, F.lit(""), {"": selectors}, later_texts)


def match_stage_selectors(
    pages: DataFrame, selectors: Selectors, later_texts: bool = True
) -> DataFrame:
    """Like `match_selectors`, but with selectors per ``stage``. Other stages are dropped."""
    stage = F.col("stage")
    return _match(
        pages.where(stage.isin(list(selectors))), stage, selectors, later_texts
    )


def _match(
    pages: DataFrame, key_col: Column, selectors: Selectors, later_texts: bool
) -> DataFrame:
    """Apply the selectors for each row's ``key_col`` value without a shuffle.

    Duplicate bodies, such as error pages, are parsed only once per batch slice.
    """
    compiled = {
        key: {name: compile_selector(css) for name, css in css_by_name.items()}
        for key, css_by_name in selectors.items()
    }
    large_types = pages.sparkSession.conf.get(
        "spark.sql.execution.arrow.useLargeVarTypes"
    )
    arrow_type = to_arrow_type(_MATCHES_TYPE, prefers_large_types=large_types == "true")

    def match_page(key: str, html: str) -> dict[str, list[tuple]]:
        page = parse_elements(html)
        return {
            name: [
                (
                    e.tag,
                    e.lead_text(),
                    e.text() if later_texts or not pos else None,
                    e.attributes(),
                )
                for pos, e in enumerate(select(page, steps))
            ]
            for name, steps in compiled[key].items()
        }

    def process_slice(batch_slice: pa.RecordBatch) -> pa.RecordBatch:
        bodies = list(
            zip(batch_slice["_kind"].to_pylist(), batch_slice["html"].to_pylist())
        )
        matches_by_body = {body: match_page(*body) for body in set(bodies)}
        matches = pa.array([matches_by_body[body] for body in bodies], arrow_type)
        return batch_slice.append_column("matches", matches).drop_columns(
            ["_kind", "html"]
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                pc.binary_length(batch["html"]).to_numpy(), _HTML_BYTES_PER_BATCH
            ):
                yield process_slice(batch[rows])

    limit_arrow_batch_size(pages.sparkSession)
    pages_with_html = pages.where(F.col("html").isNotNull()).withColumn(
        "_kind", key_col
    )
    schema = StructType(
        [*pages.drop("html").schema, StructField("matches", _MATCHES_TYPE)]
    )
    return pages_with_html.mapInArrow(process_batches, schema)


def elements(selector: str) -> Column:
    """Return a selector's matches from the output of `match_selectors`, in document order."""
    return F.col("matches")[selector]


def first_element(selector: str) -> Column:
    return F.get(elements(selector), 0)


def explode_elements(matched: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per ``selector`` and element, with a zero-based ``pos`` in the page."""
    by_selector = matched.select(
        *keep_cols, F.explode("matches").alias("selector", "found")
    )
    return by_selector.select(
        *keep_cols, "selector", F.posexplode("found").alias("pos", "element")
    ).select(*keep_cols, "selector", "pos", "element.*")


def selectors_by_stage(table: DataFrame) -> Selectors:
    """Collect a table of ``selector``, ``stage`` and ``css``. The result is sent to every task."""
    rows = collect_if_small(table, _MAX_SELECTORS)
    if rows is None:
        raise ValueError(f"a selector table holds at most {_MAX_SELECTORS} rows")
    selectors: dict[str, dict[str, str]] = {}
    for row in rows.to_pylist():
        selectors.setdefault(row["stage"], {})[row["selector"]] = row["css"]
    return selectors
