"""Arithmetic and time expressions that do not depend on session settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def round_to_six_places(value: Column) -> Column:
    """Round a non-negative score or distance to six decimals so float error cannot break ties.

    Uses only doubles: `round` allocates a BigDecimal per row, and `floor` clips to the long range.
    """
    return F.rint(value * 1e6) / 1e6


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the epoch-based index of the ``seconds``-wide bucket containing ``timestamp``."""
    micros = F.unix_micros(timestamp)
    width = F.lit(seconds * MICROS)
    return F.call_function("div", micros - F.pmod(micros, width), width)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, 86_400).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS
