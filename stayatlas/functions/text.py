"""Column expressions for tokenizing, hashing and parsing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = r"[\p{L}\p{N}_]+"
_DECIMAL = r"\A\s*+(-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++))\s*+\z"


def tokens(text: Column | str) -> Column:
    """Tokenize lowercased text into runs of letters, numbers and ``_``. Null yields no tokens."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN), 0)


def distinct_tokens(*texts: Column | str) -> Column:
    """Return the distinct tokens across all the given text columns."""
    return F.array_distinct(tokens(F.concat_ws(" ", *texts)))


def digest(text: Column | str) -> Column:
    """Hash text to a 128-bit key to avoid shuffling the full text."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def first_capture(text: Column | str, pattern: str) -> Column:
    """Extract capture group 1 from the first match, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal as a double. Unlike a cast, return null for 'NaN', '1e3' or '8.5f'."""
    return first_capture(text, _DECIMAL).cast("double")


def normalize_country(name: Column | str) -> Column:
    """Normalize a country name for storage: 'Kruvia (Upper)' becomes 'Kruvia_Upper_'."""
    return F.regexp_replace(name, "[^A-Za-z0-9_]+", "_")
