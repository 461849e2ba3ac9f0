"""Extraction of links, hotel details and review scores from fetched responses.

Extraction runs before deduplicating to the latest response per URL, so only the extracted values
are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.text import parse_decimal, first_capture
from stayatlas.operators.elements import elements, first_element, match_stage_selectors
from stayatlas.operators.groups import latest
from stayatlas.schemas import (
    DIRECTORY_STAGES,
    HOTELS,
    OK,
    PARSE_FAILED,
    REVIEWS,
    SCORES,
)
from stayatlas.site_profile import DEFAULT_SITE, SiteProfile

RESPONSE_COLUMNS = ("stage", "url", "fetch_id", "fetched_at")


def latest_pages(responses: DataFrame) -> DataFrame:
    """Return the latest response for each stage and URL, referred to as its *page*."""
    return latest(responses, ["stage", "url"], ["fetched_at", "fetch_id"])


def extract_pages(
    fetches: DataFrame, stages: Sequence[str], site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Apply `extract_responses` and deduplicate to one row per page."""
    return latest_pages(extract_responses(fetches, stages, site))


def extract_responses(
    fetches: DataFrame,
    stages: Sequence[str],
    site: SiteProfile = DEFAULT_SITE,
    keep: Sequence[str] = RESPONSE_COLUMNS,
) -> DataFrame:
    """Parse every response for the given stages in one scan. Supports streaming DataFrames.

    In addition to the ``keep`` columns, directory stages yield ``links``, HOTELS yields
    ``details`` and REVIEWS yields ``review``. Each is null for rows of other stages.
    """
    stage = F.col("stage")
    input_cols, output_cols = [*keep, "html"], [*keep]
    if set(stages) & set(DIRECTORY_STAGES):
        output_cols.append(links("link").alias("links"))
    if HOTELS in stages:
        input_cols.append(
            F.when(stage == HOTELS, _extract_source_values(site)).alias("source")
        )
        output_cols.append(
            F.when(stage == HOTELS, _extract_hotel_details(site)).alias("details")
        )
    if REVIEWS in stages:
        output_cols.append(
            F.when(stage == REVIEWS, _extract_review_scores()).alias("review")
        )
    selectors = {name: site.selectors(name) for name in stages}
    matched = match_stage_selectors(
        fetches.select(*input_cols), selectors, later_texts=False
    )
    return matched.select(*output_cols)


def links(selector: str) -> Column:
    """Extract the ``label`` and ``href`` of each matched element that has an href."""
    anchors = F.transform(
        elements(selector),
        lambda a: F.struct(
            a["lead_text"].alias("label"), a["attrs"]["href"].alias("href")
        ),
    )
    return F.filter(anchors, lambda link: link["href"].isNotNull())


def extract_coordinates(html_col: str, site: SiteProfile) -> list[Column]:
    """Extract the first latitude and longitude assigned in the page's scripts, as strings."""
    return [
        first_capture(html_col, site.latitude_pattern).alias("latitude"),
        first_capture(html_col, site.longitude_pattern).alias("longitude"),
    ]


def extract_pictures(html_col: str, site: SiteProfile) -> Column:
    """Extract the distinct large picture URLs from the page source, sorted ascending."""
    urls = F.regexp_extract_all(html_col, F.lit(site.picture_pattern), 0)
    return F.sort_array(F.array_distinct(urls))


def extract_price(html_col: str, site: SiteProfile) -> Column:
    """Format the first price match as a label such as 'From $120'."""
    return F.concat(F.lit("From "), first_capture(html_col, site.price_pattern))


def extract_rating() -> Column:
    """Parse the first rating element as a number; null if the page has no rating."""
    return F.when(_has_rating(), parse_decimal(first_element("rating")["lead_text"]))


def extract_address() -> Column:
    """Return the lead text of the first address element, or an empty string if there is none."""
    address = first_element("address")
    return F.when(address.isNull(), "").otherwise(address["lead_text"])


def extract_description() -> Column:
    return first_element("description")["text"]


def extract_reviews_url(site: SiteProfile) -> Column:
    return site.absolute_url(first_element("reviews_link")["attrs"]["href"])


def _has_rating() -> Column:
    """Check for at least two rating elements, since a real rating is repeated on the page."""
    return F.size(elements("rating")) >= 2


def _extract_source_values(site: SiteProfile) -> Column:
    return F.struct(
        *extract_coordinates("html", site),
        extract_pictures("html", site).alias("pictures"),
        extract_price("html", site).alias("price"),
    )


def _extract_hotel_details(site: SiteProfile) -> Column:
    source = F.col("source")
    values = {
        "latitude": parse_decimal(source["latitude"]),
        "longitude": parse_decimal(source["longitude"]),
        "rate": extract_rating(),
        "address": extract_address(),
        "pictures": source["pictures"],
        "description": extract_description(),
        "reviews_url": extract_reviews_url(site),
        "price": source["price"],
    }
    # Numeric fields are optional, but must parse successfully when present.
    is_valid = (
        values["description"].isNotNull()
        & values["reviews_url"].isNotNull()
        & (source["latitude"].isNull() | values["latitude"].isNotNull())
        & (source["longitude"].isNull() | values["longitude"].isNotNull())
        & (~_has_rating() | values["rate"].isNotNull())
    )
    return _with_parse_status("page_status", is_valid, values)


def _extract_review_scores() -> Column:
    total = first_element("total")["lead_text"]
    breakdown = first_element("breakdown")
    values = {
        "review_total": parse_decimal(F.translate(total, "\n", "")),
        **{
            score: parse_decimal(breakdown["attrs"][f"data-{score}"])
            for score in SCORES
        },
    }
    return _with_parse_status(
        "review_status", total.isNotNull() & breakdown.isNotNull(), values
    )


def _with_parse_status(
    status_field: str, is_valid: Column, values: dict[str, Column]
) -> Column:
    """Build a struct of the parse status and ``values``, which is null unless the status is 'ok'.

    Parsing is all-or-nothing: an invalid page yields no partial values.
    """
    values_struct = F.struct(*(value.alias(name) for name, value in values.items()))
    return F.struct(
        F.when(is_valid, OK).otherwise(PARSE_FAILED).alias(status_field),
        F.when(is_valid, values_struct).alias("values"),
    )
