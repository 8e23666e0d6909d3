"""Lineage columns: which feed wrote a row and when.

Every stored table ends with ``_source string`` and ``_imported_at timestamp_ntz``. Consumers
see the table without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import ntz
from tidemark.operators.merge import IMPORTED_AT, LINEAGE, SOURCE


def _time(at: str | Column) -> Column:
    return ntz(at) if isinstance(at, str) else at.cast("timestamp_ntz")


def stamp_lineage(df: DataFrame, source: str, loaded_at: str | Column) -> DataFrame:
    """Add one ``_source`` label and one ``_imported_at`` for the whole load."""
    return df.withColumns({SOURCE: F.lit(source).cast("string"), IMPORTED_AT: _time(loaded_at)})


def backfill_lineage(df: DataFrame, source: str, at: str | Column) -> DataFrame:
    """Add whichever lineage column is missing, with defaults; existing ones stay untouched."""
    add = {}
    if SOURCE not in df.columns:
        add[SOURCE] = F.lit(source).cast("string")
    if IMPORTED_AT not in df.columns:
        add[IMPORTED_AT] = _time(at)
    return df.withColumns(add) if add else df


def public_projection(df: DataFrame) -> DataFrame:
    """Every column except the lineage columns, in stored order."""
    return df.select(*[c for c in df.columns if c not in LINEAGE])
