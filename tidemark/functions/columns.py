"""Column expressions shared by the jobs.

Every function here takes and returns a :class:`pyspark.sql.Column` and is built only from
built-in Spark SQL functions, so it stays inside whole-stage code generation and never runs
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace stripped from key values before they are compared: blanks, tabs, newlines,
# vertical tabs, form feeds and carriage returns.
_EDGE_WHITESPACE = r"^[\s]+|[\s]+$"

# Texts that mean "no finish time" in a status report.
FINISH_PLACEHOLDERS = ["", "null", "none", "undefined", "0", "00000000"]

# Texts read as true by a registry flag.
TRUE_FLAGS = ["true", "1", "yes", "oui"]

_ISO_TS = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(text: str) -> Column:
    """A timestamp_ntz literal, independent of the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def key_text(c: str | Column) -> Column:
    """Value as text with edge whitespace stripped; NULL becomes ''."""
    return F.regexp_replace(F.coalesce(col_of(c).cast("string"), F.lit("")), _EDGE_WHITESPACE, "")


def compact_date(c: str | Column) -> Column:
    """Calendar day of an ISO timestamp text as ``yyyyMMdd``, in the text's own offset.

    ISO text loses its dashes and keeps the first eight characters; any other text keeps its
    first eight characters once dashes are removed.
    """
    return F.substring(F.regexp_replace(col_of(c), "-", ""), 1, 8)


def yyyymmdd_date(c: str | Column) -> Column:
    """``yyyyMMdd`` text as a DATE; NULL when it is not a real calendar date.

    The text is parsed once, as a midnight in the session zone, and read back as a date in
    that same zone, so the calendar day never shifts.
    """
    s = col_of(c)
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_timestamp(s, F.lit("yyyyMMdd")).cast("date"))


def yyyymmdd_valid(c: str | Column) -> Column:
    """True when the text is a real calendar date written ``yyyyMMdd``."""
    return yyyymmdd_date(c).isNotNull()


def yyyymmdd_timestamp(c: str | Column) -> Column:
    """``yyyyMMdd`` text as midnight timestamp_ntz; NULL when it is not a real date."""
    return yyyymmdd_date(c).cast("timestamp_ntz")


def stripped(c: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def normalize_timestamp(c: str | Column) -> Column:
    """A report time as UTC seconds ``yyyy-MM-ddTHH:mm:ss``.

    A blank between date and time becomes ``T``, fractions are dropped, and an offset
    (``Z``, ``+hh:mm`` or ``-hh:mm``) is applied and removed. Text that is not such a
    timestamp comes back trimmed; NULL stays NULL.
    """
    s = stripped(c)
    day = F.regexp_extract(s, _ISO_TS, 1)
    clock = F.regexp_extract(s, _ISO_TS, 2)
    offset = F.regexp_extract(s, _ISO_TS, 4)
    local = F.concat(day, F.lit(" "), clock).try_cast("timestamp_ntz")
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when(
        (offset == "") | (offset == "Z"), F.lit(0)
    ).otherwise(
        sign * (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int"))
    )
    utc = F.timestamp_add("MINUTE", -minutes, local)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s.rlike(_ISO_TS) & local.isNotNull(), F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss"))
        .otherwise(s)
    )


def is_finish_placeholder(c: str | Column) -> Column:
    """True for finish texts that stand for "no time": blank, null, none, undefined, 0."""
    return F.lower(stripped(c)).isin(FINISH_PLACEHOLDERS)


def parse_flag(c: str | Column) -> Column:
    """Registry flag text: true for true/1/yes/oui in any case, and when absent."""
    s = col_of(c)
    return F.when(s.isNull(), F.lit(True)).otherwise(F.lower(F.trim(s.cast("string"))).isin(TRUE_FLAGS))


def format_duration(seconds: str | Column) -> Column:
    """Whole seconds as ``45s``, ``2m 5s`` or ``1h 1m`` (truncating)."""
    s = col_of(seconds).cast("long")
    h = F.floor(s / 3600)
    m = F.floor((s % 3600) / 60)
    sec = s % 60
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s >= 3600, F.format_string("%dh %dm", h, m))
        .when(s >= 60, F.format_string("%dm %ds", F.floor(s / 60), sec))
        .otherwise(F.format_string("%ds", s))
    )


def decimal_text(c: str | Column) -> Column:
    """A decimal as plain text with its scale, e.g. ``-12.50``; NULL stays NULL."""
    return col_of(c).cast("string")


def timestamp_text(c: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``; NULL stays NULL."""
    return F.date_format(col_of(c), "yyyy-MM-dd HH:mm:ss")


def value_text(c: str | Column, data_type: str) -> Column:
    """Any stored value as comparable text: decimals keep their scale, timestamps to seconds."""
    if data_type.startswith("timestamp") or data_type == "date":
        return timestamp_text(c)
    return col_of(c).cast("string")


def canonical_json(c: str | Column) -> Column:
    """JSON text re-serialised with keys sorted at every level, numbers kept digit for digit.

    NULL when the text is not JSON.
    """
    return F.to_json(F.try_parse_json(col_of(c)))
