"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space; Spark's trim only removes spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Any run of Unicode white space inside a text.
_SPACE_RUN = r"(?U)\s+"
# A plain decimal literal: optional sign, digits with an optional fraction,
# optional exponent. Rejects Spark-only forms such as '1d' or hex floats.
_DECIMAL_LITERAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

FREQ_ANNUAL = "Annual"
FREQ_QUARTERLY = "Quarterly"
RATIOS = ["ROE", "PBR", "PER", "ROA", "EPS"]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Strip surrounding Unicode white space."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def collapse_space(c: Column | str) -> Column:
    """Collapse inner runs of white space to one space and strip."""
    return ustrip(F.regexp_replace(col_of(c), _SPACE_RUN, " "))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that coalesce and aggregates treat it as missing."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def lenient_number(c: Column | str) -> Column:
    """Parse page text as a number.

    ',' and '%' are removed and the rest stripped; a plain decimal literal
    becomes its value and anything else ('', '-', 'N/A', '(12)', '1d') is
    NULL. A percent keeps its units.
    """
    cleaned = ustrip(F.translate(col_of(c), ",%", ""))
    return F.when(cleaned.rlike(_DECIMAL_LITERAL), cleaned.try_cast("double"))


def period_month_end(c: Column | str) -> Column:
    """'yyyy/M' or 'yyyy.M' (month 1-12) to the last day of that month."""
    p = F.translate(ustrip(c), "/", ".")
    m = F.regexp_extract(p, r"^(\d{4})\.(\d{1,2})$", 2)
    y = F.regexp_extract(p, r"^(\d{4})\.(\d{1,2})$", 1)
    month = F.when(m != "", m.cast("int"))
    ok = month.between(1, 12)
    return F.when(ok, F.last_day(F.make_date(y.cast("int"), month, F.lit(1))))


def compact_date(c: Column | str) -> Column:
    """'yyyyMMdd' to a date; an impossible calendar date is NULL."""
    c = col_of(c)
    return F.when(c.rlike(r"^\d{8}$"), F.try_to_date(c, "yyyyMMdd"))


def period_label(freq: Column | str, period_end: Column | str) -> Column:
    """Calendar label: 'YYYY' for annual records, 'YYYYQn' for quarterly ones."""
    pe = col_of(period_end)
    year = F.year(pe).cast("string")
    return F.when(col_of(freq) == FREQ_QUARTERLY,
                  F.concat(year, F.lit("Q"), F.quarter(pe).cast("string"))
                  ).otherwise(year)


def period_sort_key(label: Column | str) -> Column:
    """Sort key for period labels: years before their quarters, others last.

    'YYYY' sorts as (YYYY, 0) and 'YYYYQn' as (YYYY, n); any other label
    comes after all of them, in plain string order.
    """
    lab = ustrip(label)
    year = F.regexp_extract(lab, r"^(\d{4})(Q[1-4])?$", 1)
    quarter = F.regexp_extract(lab, r"^\d{4}Q([1-4])$", 1)
    known = year != ""
    return F.struct(
        (~known).alias("other"),
        F.when(known, year.cast("int")).alias("year"),
        F.when(quarter != "", quarter.cast("int")).otherwise(F.lit(0)).alias("quarter"),
        lab.alias("label"),
    )


def vendor_symbol(c: Column | str) -> Column:
    """Member-page symbol to vendor form: stripped, '.' to '-', upper case."""
    return F.upper(F.translate(ustrip(c), ".", "-"))


def normalize_us_key(c: Column | str) -> Column:
    """Stored US ticker key: stripped and upper-cased."""
    return F.upper(ustrip(c))


def normalize_kr_key(c: Column | str) -> Column:
    """Stored KR code: stripped; all-digit keys shorter than six are zero-padded.

    Longer keys are never truncated (a bare lpad would cut them).
    """
    k = ustrip(c)
    return F.when(k.rlike(r"^\d+$") & (F.length(k) < 6), F.lpad(k, 6, "0")).otherwise(k)


def pad_code(c: Column | str) -> Column:
    """Member code to six characters; six or more are left as they are."""
    k = col_of(c)
    return F.when(F.length(k) < 6, F.lpad(k, 6, "0")).otherwise(k)


def normalize_key(market: Column | str, ticker: Column | str) -> Column:
    """Stored key normalisation chosen per market."""
    return F.when(col_of(market) == "KR", normalize_kr_key(ticker)) \
        .otherwise(normalize_us_key(ticker))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_clock(ts: Column | str) -> Column:
    """A timestamp instant as UTC wall-clock time (timestamp_ntz).

    Built from epoch microseconds, so the session time zone plays no part.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(ts)), _epoch_ntz())


# Exchange time zones given their own branch in wall_clock, so that each is
# resolved once per task instead of once per row. Other zones still work.
EXCHANGE_ZONES = [
    "America/New_York", "America/Chicago", "America/Denver", "America/Los_Angeles",
    "America/Toronto", "Europe/London", "Europe/Paris", "Europe/Berlin",
    "Asia/Seoul", "Asia/Tokyo", "Asia/Hong_Kong", "Asia/Shanghai", "Australia/Sydney", "UTC",
]


def _shift(ts: Column, zone: Column) -> Column:
    shifted = F.from_utc_timestamp(ts, zone)
    return F.timestamp_add("MICROSECOND", F.unix_micros(shifted), _epoch_ntz())


def wall_clock(ts: Column | str, tz: Column | str) -> Column:
    """A timestamp instant as wall-clock time (timestamp_ntz) in the zone
    named by ``tz``, daylight saving applied.

    ``from_utc_timestamp`` shifts the instant's microseconds by the zone's
    offset; reading those microseconds back as a zone-less time keeps the
    session time zone out of the result.
    """
    ts, tz = col_of(ts), col_of(tz)
    expr = None
    for z in EXCHANGE_ZONES:
        branch = _shift(ts, F.lit(z))
        expr = F.when(tz == z, branch) if expr is None else expr.when(tz == z, branch)
    return expr.otherwise(_shift(ts, tz))


def utc_hour(ts: Column | str) -> Column:
    """Truncate an instant to its UTC hour, independent of the session zone."""
    secs = F.unix_seconds(col_of(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def day_start(d: Column | str) -> Column:
    """Midnight starting a date, as timestamp_ntz."""
    return col_of(d).cast("timestamp_ntz")


def safe_div(a: Column, b: Column) -> Column:
    """Division that is NULL for a NULL operand or a zero divisor."""
    return F.try_divide(a, b)
