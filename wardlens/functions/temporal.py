"""Column expressions for timezone-naive timestamps, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.numeric import as_column

MICROS_PER_DAY = 86_400_000_000
DAYS_PER_YEAR = 365.25

# A date from year 1 on, optionally followed by a space or 'T' and a time of day.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    elapsed = as_column(end) - as_column(start)
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return elapsed_micros(start, end) / MICROS_PER_DAY


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Return the 24-hour days from ``start`` to ``end``, floored: -12 hours gives -1."""
    micros = elapsed_micros(start, end)
    micros_per_day = F.lit(MICROS_PER_DAY)
    return F.call_function(
        "div", micros - F.pmod(micros, micros_per_day), micros_per_day
    )


def year_difference(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar years, ignoring month and day."""
    return F.year(end) - F.year(start)


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add a whole number of hours to a timestamp."""
    return as_column(timestamp) + F.make_dt_interval(hours=F.lit(hours))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    # date_format would convert through the session time zone and shift timestamps in its DST gap.
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def parse_timestamp(text: Column | str, strict: bool = False) -> Column:
    """Parse text matching ``TIMESTAMP_PATTERN``, ignoring leading and trailing spaces.

    Null or blank text returns null. Malformed text also returns null, or fails the job if ``strict``.
    """
    text = F.trim(text)
    parsed = F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("Malformed timestamp: "), text))
    return F.coalesce(parsed, F.when(text != "", parse_error))


def is_malformed(text: Column | str, parsed: Column | str) -> Column:
    """Check whether ``text`` is non-blank but ``parsed`` is null. Never returns null."""
    return (F.coalesce(F.trim(text), F.lit("")) != "") & F.isnull(parsed)
