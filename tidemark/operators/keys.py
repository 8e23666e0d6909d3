"""Key diagnostics and per-key reductions.

All of these are grouped aggregations, so Spark combines rows map-side before the shuffle:
a key held by a third of all rows (for example many copies of one row) collapses to one
partial row per task instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import key_text


def present_keys(df: DataFrame, keys: list[str]) -> list[str]:
    """Configured key columns that the frame has, in configured order (case matters)."""
    return [k for k in keys if k in df.columns]


def key_label(keys: list[str], prefix: str = "_k_") -> Column:
    """``col=value|col=value`` from the normalised key columns ``{prefix}{col}``."""
    return F.concat_ws("|", *[F.concat(F.lit(f"{k}="), F.col(f"{prefix}{k}")) for k in keys])


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key groups with more than one row: ``label`` and ``rows``.

    Values are compared as stripped text with NULL read as '', each key column on its own, so
    that labels cannot collide. Unknown key columns are ignored; no key gives no groups.
    """
    keys = present_keys(df, keys)
    if not keys:
        return df.sparkSession.createDataFrame([], "label string, rows bigint")
    norm = [key_text(k).alias(f"_k_{k}") for k in keys]
    groups = df.groupBy(*norm).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return groups.select(key_label(keys).alias("label"), "rows")


def duplicate_column_diff_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per duplicate key group: ``label``, ``rows`` and ``differing``.

    A column other than the keys disagrees when its rows do not all hold the same value; NULL
    differs from any value and two NULLs agree. ``differing`` lists those column names sorted
    and joined by ',', or says ``identical``.
    """
    keys = present_keys(df, keys)
    others = [c for c in df.columns if c not in keys]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in others:
        aggs += [F.count(c).alias(f"_n_{c}"), F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    grouped = df.groupBy(*[key_text(k).alias(f"_k_{k}") for k in keys]).agg(*aggs).where(F.col("rows") > 1)
    flags = [
        F.when(
            ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("rows")))
            | (F.col(f"_lo_{c}") != F.col(f"_hi_{c}")),
            F.lit(c),
        )
        for c in others
    ]
    # Columns are listed in sorted name order; concat_ws skips the columns that agree.
    names = F.concat_ws(",", *[f for _, f in sorted(zip(others, flags))]) if flags else F.lit("")
    return grouped.select(
        key_label(keys).alias("label"),
        "rows",
        F.when(names == "", F.lit("identical")).otherwise(names).alias("differing"),
    )


def reduce_per_key(df: DataFrame, keys: list[str], order: str, compare: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    Rows equal in ``compare`` (default: every column except keys and ``order``) count once; a
    key whose greatest ``order`` holds two different rows is left out, since no row can be
    chosen. Keys are compared exactly with NULL equal to NULL. The reduction is a single
    grouped aggregation of ``max`` and ``min`` over structs, which Spark computes partially
    on the map side.
    """
    compare = compare or [c for c in df.columns if c not in keys and c != order]
    rest = [c for c in df.columns if c not in keys and c != order and c not in compare]
    fields = compare + rest
    hi = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in fields])).alias("_hi")
    lo = F.min(F.struct((-F.col(order)).alias("_o"), *[F.col(c) for c in compare])).alias("_lo")
    g = df.groupBy(*keys).agg(hi, lo)
    same = F.struct(*[F.col(f"_hi.{c}") for c in compare]).eqNullSafe(F.struct(*[F.col(f"_lo.{c}") for c in compare]))
    return g.where(same).select(*keys, F.col("_hi._o").alias(order), *[F.col(f"_hi.{c}").alias(c) for c in fields]).select(*df.columns)


def latest_rows_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Every distinct row of each key's greatest ``order``; ties between different rows are kept.

    Copies collapse first (a partial aggregation), then the greatest ``order`` per key is
    joined back on key and ``order`` together, which spreads a hot key's rows over many
    partitions instead of one.
    """
    distinct = df.dropDuplicates()
    latest = distinct.groupBy(*keys).agg(F.max(order).alias("_max"))
    cond = [distinct[k].eqNullSafe(latest[k]) for k in keys] + [distinct[order] == latest["_max"]]
    return distinct.join(latest, cond, "left_semi")


def whitespace_key_collisions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Normalised keys reached by more than one distinct raw key: label, raw_keys, rows."""
    norm = [key_text(k).alias(f"_k_{k}") for k in keys]
    per_raw = rows.groupBy(*norm, *[F.col(k) for k in keys]).agg(F.count(F.lit(1)).alias("_rows"))
    per_norm = per_raw.groupBy(*[f"_k_{k}" for k in keys]).agg(
        F.count(F.lit(1)).alias("raw_keys"), F.sum("_rows").alias("rows")
    )
    return per_norm.where(F.col("raw_keys") > 1).select(key_label(keys).alias("label"), "raw_keys", "rows")


def semi_join_keys(df: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key equals a wanted key exactly; NULL never matches.

    No broadcast hint: adaptive execution turns this into a broadcast join only when the
    wanted keys prove small at run time.
    """
    return df.join(wanted.select(*keys).dropDuplicates(), keys, "left_semi")
