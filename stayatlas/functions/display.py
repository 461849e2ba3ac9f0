"""Display formatting for hotel records: star ratings, share links and descriptions."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings used in the result card and detail view.
SHARE_LINK = (
    "mailto:?subject=Check this hotel out!"
    "&body=Hi, I found this hotel and thought you might like it! "
)
LAST_SECTION_MARKER = "We speak your language!"
BREAK = "<br />"
BROKEN_CHAIN_LABEL = "Hotel Chain<br />:<br />"
CHAIN_LABEL = "Hotel Chain: "

_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_WHITESPACE = "\t\n\v\f\r\ufeff" + "".join(
    char
    for char in map(chr, range(0x3001))
    if unicodedata.category(char).startswith("Z")
)


def star_ratings(rating_col: str = "rate") -> list[Column]:
    """Return ``stars_full``, ``stars_half`` and ``stars_empty`` columns for a 0-10 rating.

    The rating is rounded to whole points, each worth half a star. Null gives five empty stars.
    """
    rating = F.col(rating_col).cast("double")
    shifted_rating = F.when(F.abs(rating) < float("inf"), rating + 0.5).otherwise(0.0)
    points = F.floor(F.least(F.greatest(shifted_rating, F.lit(0.0)), F.lit(10.0)))
    return [
        F.floor(points / 2).cast("int").alias("stars_full"),
        (shifted_rating % 2 >= 1).cast("int").alias("stars_half"),
        F.floor((10 - points) / 2).cast("int").alias("stars_empty"),
    ]


def share_link(url: Column | str = "url") -> Column:
    return F.concat(F.lit(SHARE_LINK), url)


def escape_and_trim(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace and HTML-escape the text."""
    text = F.btrim(text, F.lit(_WHITESPACE))
    for char, entity in _ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def newlines_to_html(text: Column) -> Column:
    """Convert newlines to HTML breaks: double between paragraphs, single in the last section.

    Text without ``LAST_SECTION_MARKER`` is formatted entirely as the last section.
    """
    marker_pos = F.greatest(F.instr(text, LAST_SECTION_MARKER), F.lit(1))
    paragraphs = F.regexp_replace(F.left(text, marker_pos - 1), "\n+", BREAK * 2)
    last_section = F.regexp_replace(F.substr(text, marker_pos), "\n+", BREAK)
    section_parts = F.split(last_section, rf"\Q{BROKEN_CHAIN_LABEL}\E", 2)
    return F.concat(paragraphs, F.array_join(section_parts, CHAIN_LABEL))
