"""Keyed merges of incoming rows onto a stored table.

Parquet tables have no ``MERGE``, so a merge is a full outer equi-join on the key whose result
is written as a new release. Each output row carries ``_action``:

========  ==============================================================
insert    key only incoming: the incoming row, with its own ``_source``
update    key on both sides: every incoming non-key value, NULLs included
skip      key on both sides, but the stored row is protected: stored row
keep      key only stored: stored row
========  ==============================================================

Values are chosen by presence flags, never by ``coalesce(new, old)``, so an incoming NULL
overwrites. The join shuffles both sides on the key once; after the reduction to one row per
key both sides are unique per key, so the join cannot skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import value_text

ACTION = "_action"
SOURCE = "_source"
IMPORTED_AT = "_imported_at"
LINEAGE = (SOURCE, IMPORTED_AT)


def _incoming_value(incoming: DataFrame, target: DataFrame, c: str) -> Column:
    if c in incoming.columns:
        return F.col(f"_in_{c}")
    return F.lit(None).cast(target.schema[c].dataType)


def merge_by_key(
    target: DataFrame,
    incoming: DataFrame,
    keys: list[str],
    protected: str | None = None,
    keep_source: bool = True,
) -> DataFrame:
    """Merge ``incoming`` onto ``target`` by ``keys``; target's columns, in order, plus ``_action``.

    ``protected``: a matched key whose stored ``_source`` equals it is skipped. The test is a
    plain inequality, so a NULL stored ``_source`` is protected as well.
    ``keep_source``: an update keeps the stored ``_source`` (default); with False the incoming
    label replaces it, which transfers ownership of the row.
    """
    nonkey = [c for c in target.columns if c not in keys]
    inc = incoming.select(
        *keys,
        *[F.col(c).alias(f"_in_{c}") for c in nonkey if c in incoming.columns],
        F.lit(True).alias("_in_here"),
    )
    tgt = target.withColumn("_t_here", F.lit(True))
    joined = tgt.join(inc, keys, "full_outer")
    t_here = F.col("_t_here").isNotNull()
    i_here = F.col("_in_here").isNotNull()
    if protected is None or SOURCE not in target.columns:
        guarded = F.lit(False)
    else:
        guarded = F.coalesce(F.col(SOURCE) != F.lit(protected), F.lit(False)) == F.lit(False)
    action = (
        F.when(~t_here, F.lit("insert"))
        .when(~i_here, F.lit("keep"))
        .when(guarded, F.lit("skip"))
        .otherwise(F.lit("update"))
    )
    joined = joined.withColumn(ACTION, action)
    a = F.col(ACTION)
    take_incoming = a.isin("insert", "update")
    out: list[Column] = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c == SOURCE and keep_source:
            out.append(F.when(a == "insert", _incoming_value(incoming, target, c)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(take_incoming, _incoming_value(incoming, target, c)).otherwise(F.col(c)).alias(c))
    return joined.select(*out, a)


def upsert(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys and overwrite matched rows, keeping their stored ``_source``."""
    return merge_by_key(target, incoming, keys)


def guarded_upsert(target: DataFrame, incoming: DataFrame, keys: list[str], protected: str) -> DataFrame:
    """As :func:`upsert`, but matched rows owned by ``protected`` (or unlabelled) are skipped."""
    return merge_by_key(target, incoming, keys, protected=protected)


def promote_source(active: DataFrame, staging: DataFrame, keys: list[str], source: str, protected: str) -> DataFrame:
    """Guarded merge of the staging rows labelled ``source`` into the live table.

    Promoted rows carry their staged ``_source`` and ``_imported_at``.
    """
    promoted = staging.where(F.col(SOURCE) == F.lit(source))
    return merge_by_key(active, promoted, keys, protected=protected, keep_source=False)


def restore_source(staging: DataFrame, active: DataFrame, source: str) -> DataFrame:
    """Staging without ``source``'s rows, plus the live table's rows of ``source``.

    Unlabelled staging rows are kept. Rows are kept as they are, so a key can now appear twice.
    """
    kept = staging.where(~F.col(SOURCE).eqNullSafe(F.lit(source)))
    return kept.unionByName(active.where(F.col(SOURCE) == F.lit(source)).select(*staging.columns))


def merge_counts(merged: DataFrame) -> DataFrame:
    """fetched, inserted, updated, skipped and kept from a merge's ``_action`` column.

    Every incoming key is inserted, updated or skipped, so fetched is their sum.
    """
    a = F.col(ACTION)
    c = merged.agg(
        F.count_if(a == "insert").alias("inserted"),
        F.count_if(a == "update").alias("updated"),
        F.count_if(a == "skip").alias("_skip"),
        F.count_if(a == "keep").alias("kept"),
    )
    return c.select(
        (F.col("inserted") + F.col("updated") + F.col("_skip")).alias("fetched"),
        "inserted",
        "updated",
        F.col("_skip").alias("skipped"),
        "kept",
    )


def conflict_diff(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Per incoming key: 'absent', 'identical', or one 'changed' row per differing column.

    Keys and lineage columns are not compared; values are shown as text.
    """
    compared = [c for c in target.columns if c not in keys and c not in LINEAGE and c in incoming.columns]
    types = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    inc = incoming.select(*keys, *[F.col(c).alias(f"_in_{c}") for c in compared])
    tgt = target.select(*keys, *compared, F.lit(True).alias("_t_here"))
    j = inc.join(tgt, keys, "left")
    differs = {c: ~F.col(c).eqNullSafe(F.col(f"_in_{c}")) for c in compared}
    n_diff = F.lit(0)
    for d in differs.values():
        n_diff = n_diff + d.cast("int")
    none = F.struct(
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"),
    )
    changed = F.array(*[
        F.when(differs[c], F.struct(F.lit(c).alias("column_name"),
                                     value_text(F.col(c), types[c]).alias("old_value"),
                                     value_text(F.col(f"_in_{c}"), types[c]).alias("new_value")))
        for c in compared
    ])
    j = j.withColumn(
        "_o",
        F.when(F.col("_t_here").isNull(), F.lit("absent"))
        .when(n_diff == 0, F.lit("identical"))
        .otherwise(F.lit("changed")),
    )
    j = j.withColumn("_e", F.explode(F.when(F.col("_o") == "changed", changed).otherwise(F.array(none))))
    j = j.where((F.col("_o") != "changed") | F.col("_e").isNotNull())
    return j.select(
        *keys,
        F.col("_o").alias("outcome"),
        F.col("_e.column_name").alias("column_name"),
        F.col("_e.old_value").alias("old_value"),
        F.col("_e.new_value").alias("new_value"),
    )


def patch_rows(
    target: DataFrame,
    changes: DataFrame,
    keys: list[str],
    columns: list[str],
    keep_on_null: bool,
    stamp_column: str | None = None,
    stamp: Column | None = None,
) -> DataFrame:
    """Update ``columns`` of matching rows from ``changes``; insert nothing.

    With ``keep_on_null`` a NULL change keeps the stored value. ``stamp_column`` is set to
    ``stamp`` on rows where some value actually changed. ``changes`` holds one row per key.
    """
    ch = changes.select(*keys, *[F.col(c).alias(f"_ch_{c}") for c in columns], F.lit(True).alias("_ch_here"))
    j = target.join(ch, keys, "left")
    matched = F.col("_ch_here").isNotNull()
    new_vals = {}
    for c in columns:
        change = F.col(f"_ch_{c}")
        v = F.coalesce(change, F.col(c)) if keep_on_null else change
        new_vals[c] = F.when(matched, v).otherwise(F.col(c))
    changed = F.lit(False)
    for c in columns:
        changed = changed | ~new_vals[c].eqNullSafe(F.col(c))
    out = []
    for c in target.columns:
        if c in new_vals:
            out.append(new_vals[c].alias(c))
        elif stamp_column is not None and c == stamp_column and stamp is not None:
            out.append(F.when(matched & changed, stamp.cast(target.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def insert_missing(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows, then the incoming rows whose key the target lacks (``ON CONFLICT DO NOTHING``)."""
    new = incoming.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))
