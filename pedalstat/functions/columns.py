"""Scalar column expressions used across the jobs.

All of these are built from native Spark SQL functions, so they run inside
whole-stage code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ride time inside the raw duration text: two digits each for hours,
# minutes and seconds, as in '0 days 00:19:53.000000000'.
DURATION_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

# A day-count prefix of the raw duration text, as in '1 days 02:00:00...'.
DAY_PREFIX_PATTERN = "^([0-9]+) days"

# Signup date formats of the rider registry, in the order they are tried,
# each with the exact shape of text it accepts.
SIGNUP_FORMATS = [
    ("dd/MM/yyyy", "[0-9]{2}/[0-9]{2}/[0-9]{4}"),
    ("yyyy-MM-dd", "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    ("yyyy-MM-dd HH:mm:ss", "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"),
]

# Calendar names in English; weekday numbering starts on Sunday (1).
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday",
                 "Friday", "Saturday"]

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_hms(raw: str | Column) -> Column:
    """The first HH:MM:SS match in the raw duration text, or NULL."""
    return F.regexp_substr(col_of(raw), F.lit(DURATION_PATTERN))


def duration_minutes(raw: str | Column, include_days: bool = False) -> Column:
    """Ride time in fractional minutes from text such as '0 days 00:19:53.000'.

    Takes the first two-digit HH:MM:SS match; text without one (such as
    'NaT') and NULL give NULL. The day prefix is ignored unless
    ``include_days`` is set, in which case each day adds 1,440 minutes.
    """
    parts = F.split(duration_hms(raw), ":")
    seconds = (parts.getItem(0).cast("long") * 3600 + parts.getItem(1).cast("long") * 60
               + parts.getItem(2).cast("long"))
    minutes = seconds.cast("double") / F.lit(60.0)
    if include_days:
        days = F.coalesce(F.regexp_extract(col_of(raw), DAY_PREFIX_PATTERN, 1).try_cast("long"),
                          F.lit(0))
        minutes = minutes + days.cast("double") * F.lit(1440.0)
    return minutes


def duration_outcome(raw: str | Column) -> Column:
    """How raw duration text parses: 'null', 'no_match', 'multi_day' or 'parsed'."""
    raw = col_of(raw)
    days = F.regexp_extract(raw, DAY_PREFIX_PATTERN, 1)
    return (F.when(raw.isNull(), F.lit("null"))
            .when(duration_hms(raw).isNull(), F.lit("no_match"))
            .when((days != "") & (days.try_cast("decimal(38,0)") != 0), F.lit("multi_day"))
            .otherwise(F.lit("parsed")))


def weekday_number(ts: str | Column) -> Column:
    """Weekday as 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(col_of(ts))


def weekday_label(ts: str | Column, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Full weekday name, Sunday first, from caller-supplied names."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), weekday_number(ts))


def month_label(ts: str | Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Full month name in calendar order, from caller-supplied names."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(col_of(ts)))


def parse_date_formats(text: str | Column,
                       formats: Sequence[tuple[str, str]] = SIGNUP_FORMATS) -> Column:
    """Date from text in the first of several formats that fits the whole trimmed text.

    Each format is a (pattern, shape) pair: the text must match the shape
    regex in full and parse to a valid date; impossible dates give NULL.
    """
    trimmed = F.trim(col_of(text))
    tries = []
    for pattern, shape in formats:
        parsed = F.to_date(F.try_to_timestamp(trimmed, F.lit(pattern)))
        tries.append(F.when(trimmed.rlike(f"^{shape}$"), parsed))
    return F.coalesce(*tries)


def date_format_name(text: str | Column,
                     formats: Sequence[tuple[str, str]] = SIGNUP_FORMATS) -> Column:
    """Name of the first format that parses the trimmed text, 'null' or 'unparsed'."""
    trimmed = F.trim(col_of(text))
    expr = F.when(col_of(text).isNull(), F.lit("null"))
    for pattern, shape in formats:
        ok = trimmed.rlike(f"^{shape}$") & F.try_to_timestamp(trimmed, F.lit(pattern)).isNotNull()
        expr = expr.when(ok, F.lit(pattern))
    return expr.otherwise(F.lit("unparsed"))


def date_from_parts(year: int | Column, month: str | Column, day: str | Column) -> Column:
    """A date from year, month and day; NULL when they form no valid date."""
    y = year if isinstance(year, Column) else F.lit(year)
    text = F.format_string("%04d-%02d-%02d", y, col_of(month), col_of(day))
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def ntz_to_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp (or a date at midnight)."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ),
                            col_of(ts).cast("timestamp_ntz"))


def micros_to_ntz(micros: str | Column) -> Column:
    """Zone-free timestamp from microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", col_of(micros).cast("long"), F.expr(_EPOCH_NTZ))


def concat_text(*cols: str | Column) -> Column:
    """Concatenate values as text; a NULL becomes the text 'NA'."""
    return F.concat(*[F.coalesce(col_of(c).cast("string"), F.lit("NA")) for c in cols])


def speed_kmh(distance_m: str | Column, minutes: str | Column) -> Column:
    """Average speed in km/h from metres and minutes; NULL for zero time."""
    return F.try_divide(col_of(distance_m).cast("double") / 1000.0,
                        col_of(minutes).cast("double") / 60.0)


def json_long(text: str | Column, path: str) -> Column:
    """The integer at a JSON path; NULL when absent or the text is not JSON."""
    return json_text(text, path).try_cast("long")


def json_text(text: str | Column, path: str) -> Column:
    """The text at a JSON path; NULL when absent or the text is not JSON."""
    # the path is found even if more text follows; as the one element of an array, it isn't
    alone = F.json_array_length(F.concat(F.lit("["), col_of(text), F.lit("]"))) == 1
    return F.when(alone, F.get_json_object(col_of(text), path))


def effect_size_h(p1: str | Column, p2: float | Column) -> Column:
    """Cohen's h between two proportions: 2 asin(sqrt(p1)) - 2 asin(sqrt(p2))."""
    p2c = p2 if isinstance(p2, Column) else F.lit(float(p2))
    return 2.0 * F.asin(F.sqrt(col_of(p1))) - 2.0 * F.asin(F.sqrt(p2c))


def uniform_hash(*cols: Column, seed: int = 0) -> Column:
    """A deterministic uniform number in [0, 1) from the given values.

    Uses the top 53 bits of a 64-bit xxHash, so it depends only on the values
    and the seed, never on partitioning or execution order.
    """
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(2.0 ** -53)
