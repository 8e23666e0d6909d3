"""Typing of delivered text rows against declared storage types.

A declared column is a name and a storage type such as ``CHAR(3)``, ``VARCHAR(10)``,
``NUMERIC(23,2)``, ``INTEGER``, ``TIMESTAMP`` or ``TEXT``. :func:`type_rows` turns the delivered
values into typed values and lists, per row, every value that does not fit: a NULL key, a text
longer than its length, an amount that is not a plain decimal or does not fit its precision,
or a date that is not a real ``yyyyMMdd`` day. Everything is one narrow projection, so typing
never shuffles and scales with the number of input files.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import yyyymmdd_timestamp, yyyymmdd_valid

# A plain decimal: optional sign, digits, optional point and digits, optional exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# An integer written as text: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"

VIOLATION_TYPE = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

_TYPE_RE = re.compile(r"^\s*([A-Za-z0-9_ ]*?)\s*(?:\((.*)\))?\s*$")


@dataclass(frozen=True)
class DeclaredColumn:
    """One declared column: lower-case name and storage type text."""

    name: str
    storage_type: str

    @property
    def base(self) -> str:
        m = _TYPE_RE.match(self.storage_type or "")
        return (m.group(1) if m else self.storage_type or "").strip().upper()

    @property
    def params(self) -> list[int]:
        m = _TYPE_RE.match(self.storage_type or "")
        if not m or not m.group(2):
            return []
        out = []
        for part in m.group(2).split(","):
            part = part.strip()
            if part.isdigit():
                out.append(int(part))
        return out

    @property
    def length(self) -> int | None:
        if self.base in ("CHAR", "VARCHAR") and self.params:
            return self.params[0]
        return None

    def decimal_type(self) -> T.DecimalType:
        p = self.params
        if not p:
            return T.DecimalType(38, 18)
        precision = min(p[0], 38)
        scale = p[1] if len(p) > 1 else 0
        return T.DecimalType(precision, min(scale, precision))

    def spark_type(self) -> T.DataType:
        b = self.base
        if b == "SMALLINT":
            return T.ShortType()
        if b == "INTEGER":
            return T.IntegerType()
        if b == "BIGINT":
            return T.LongType()
        if b == "NUMERIC":
            return self.decimal_type()
        if b == "DOUBLE PRECISION":
            return T.DoubleType()
        if b == "BOOLEAN":
            return T.BooleanType()
        if b == "TIMESTAMP":
            return T.TimestampNTZType()
        if b == "BYTEA":
            return T.BinaryType()
        return T.StringType()


def _is_text(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def _checks(c: DeclaredColumn, raw: Column, source_type: T.DataType, is_key: bool,
            trim_text: bool) -> list[tuple[str, Column, Column]]:
    """(rule, failed, offending text) for one column."""
    out: list[tuple[str, Column, Column]] = []
    text = raw.cast("string")
    if is_key:
        out.append(("null_key", raw.isNull(), F.lit(None).cast("string")))
    b = c.base
    if c.length is not None and _is_text(source_type):
        measured = F.rtrim(raw) if (b == "CHAR" or trim_text) else raw
        out.append(("length", raw.isNotNull() & (F.char_length(measured) > F.lit(c.length)), text))
    if b == "NUMERIC" and _is_text(source_type):
        t = F.trim(raw)
        ok = t.rlike(PLAIN_DECIMAL) & t.try_cast(c.decimal_type()).isNotNull()
        out.append(("numeric", raw.isNotNull() & ~ok, text))
    if b in ("SMALLINT", "INTEGER", "BIGINT") and _is_text(source_type):
        t = F.trim(raw)
        ok = t.rlike(PLAIN_INTEGER) & t.try_cast(c.spark_type()).isNotNull()
        out.append(("integer", raw.isNotNull() & ~ok, text))
    if b == "TIMESTAMP" and _is_text(source_type):
        out.append(("date", raw.isNotNull() & ~yyyymmdd_valid(raw), text))
    return out


def _typed_value(c: DeclaredColumn, raw: Column, source_type: T.DataType, trim_text: bool) -> Column:
    b = c.base
    if not _is_text(source_type):
        return raw.cast(c.spark_type()) if b not in ("CHAR", "VARCHAR", "TEXT") else raw.cast("string")
    if b in ("CHAR",) or (trim_text and b in ("VARCHAR", "TEXT", "")):
        return F.rtrim(raw)
    if b == "NUMERIC":
        return F.trim(raw).try_cast(c.decimal_type())
    if b in ("SMALLINT", "INTEGER", "BIGINT"):
        return F.trim(raw).try_cast(c.spark_type())
    if b == "DOUBLE PRECISION":
        return F.trim(raw).try_cast("double")
    if b == "BOOLEAN":
        return F.trim(raw).try_cast("boolean")
    if b == "TIMESTAMP":
        return yyyymmdd_timestamp(raw)
    return raw


def type_rows(
    df: DataFrame,
    declared: list[DeclaredColumn],
    keys: list[str],
    target_schema: T.StructType | None = None,
    trim_text: bool = False,
) -> DataFrame:
    """Typed values of ``df`` plus ``_ok`` and ``_violations`` (NULL or (column_name, rule, value)).

    Columns of ``df`` that are declared are typed; other columns pass through unchanged.
    With ``target_schema`` each typed column is finally cast to the stored column's type, so
    the rows can be merged onto that table. ``trim_text`` right-trims every text value, as a
    database with blank-padded CHAR columns delivers them.
    """
    by_name = {c.name.lower(): c for c in declared}
    src_types = {f.name.lower(): f.dataType for f in df.schema.fields}
    target_types = {f.name.lower(): f.dataType for f in target_schema.fields} if target_schema else {}
    key_set = {k.lower() for k in keys}

    findings: list[Column] = []
    for name in df.columns:
        lname = name.lower()
        if lname in key_set and lname not in by_name:
            findings.append(F.struct(F.lit(lname).alias("column_name"), F.lit("null_key").alias("rule"),
                                     F.lit(None).cast("string").alias("value"),
                                     F.col(name).isNull().alias("failed")))
        if lname not in by_name:
            continue
        for rule, failed, value in _checks(by_name[lname], F.col(name), src_types[lname], lname in key_set, trim_text):
            findings.append(F.struct(F.lit(lname).alias("column_name"), F.lit(rule).alias("rule"),
                                     value.alias("value"), failed.alias("failed")))

    # Plain expressions only (no lambdas), so the check stays inside generated code.
    ok = F.lit(True)
    for f in findings:
        ok = ok & ~F.coalesce(f["failed"], F.lit(False))
    listed = (
        F.array(*[F.when(f["failed"], F.struct(f["column_name"].alias("column_name"), f["rule"].alias("rule"),
                                                f["value"].alias("value"))) for f in findings])
        if findings
        else F.array().cast(T.ArrayType(VIOLATION_TYPE))
    )

    projected: list[Column] = []
    for name in df.columns:
        lname = name.lower()
        if lname in by_name:
            v = _typed_value(by_name[lname], F.col(name), src_types[lname], trim_text)
        else:
            v = F.col(name)
        if lname in target_types:
            v = v.cast(target_types[lname])
        projected.append(v.alias(lname))
    return df.select(*projected, ok.alias("_ok"), listed.alias("_violations"))


def add_findings(typed: DataFrame, checks: list[tuple[str, str, Column, Column]]) -> DataFrame:
    """Add (column_name, rule, failed, value) checks to a typed frame."""
    ok = F.col("_ok")
    extra = []
    for name, rule, failed, value in checks:
        ok = ok & ~F.coalesce(failed, F.lit(False))
        extra.append(F.when(failed, F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"),
                                             value.cast("string").alias("value"))))
    return typed.withColumns({"_ok": ok, "_violations": F.concat("_violations", F.array(*extra))})


def violation_rows(typed: DataFrame, carry: list[str]) -> DataFrame:
    """One row per violation: the ``carry`` columns, then column_name, rule and value.

    Only rows that fail a check are exploded.
    """
    bad = typed.where(~F.col("_ok")).select(*carry, F.explode("_violations").alias("_v"))
    return bad.where(F.col("_v").isNotNull()).select(*carry, "_v.column_name", "_v.rule", "_v.value")


def valid_rows(typed: DataFrame) -> DataFrame:
    """Rows without any violation, without the check columns."""
    return typed.where(F.col("_ok")).drop("_ok", "_violations")


class ViolationsFound(ValueError):
    """Raised by :func:`require_valid` when delivered values break their declared types."""


def require_valid(typed: DataFrame, carry: list[str], shown: int = 5) -> None:
    """Raise :class:`ViolationsFound` when any typed row fails a check.

    Only the first ``shown`` findings travel to the driver, for the message.
    """
    first = violation_rows(typed, carry).limit(shown).collect()
    if first:
        listed = "; ".join(f"{r.column_name} {r.rule} {r.value!r}" for r in first)
        raise ViolationsFound(f"delivered values break their declared types: {listed}")
