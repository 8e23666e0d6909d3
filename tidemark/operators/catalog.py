"""Schema catalog jobs over a table of fetched definitions.

A provider definition is text such as ``MANDT CHAR(3), WKGBTR NUMERIC(15,2)`` plus a key text.
These jobs parse every definition at once, map source types to storage types, resolve keys,
fingerprint each version, and compare versions and stored fingerprints. Parsing works on
arrays inside one row (higher-order functions), so a definition never needs a shuffle; only
"latest definition per table" and version-to-version comparisons group or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Commas that separate entries: those not inside parentheses (one nesting level).
ENTRY_SPLIT = r",(?![^()]*\))"

# Lineage column names dropped from provider definitions.
LINEAGE_NAMES = ["_SOURCE", "_IMPORTED_AT"]

# Source base type -> storage type.
TYPE_MAP = {
    "TEXT": "TEXT",
    "CLOB": "TEXT",
    "VARCHAR": "VARCHAR",
    "NVARCHAR": "VARCHAR",
    "CHAR": "CHAR",
    "CHARACTER": "CHAR",
    "NCHAR": "CHAR",
    "INTEGER": "INTEGER",
    "TINYINT": "SMALLINT",
    "SMALLINT": "SMALLINT",
    "MEDIUMINT": "INTEGER",
    "BIGINT": "BIGINT",
    "INT2": "SMALLINT",
    "INT8": "BIGINT",
    "NUMERIC": "NUMERIC",
    "DECIMAL": "NUMERIC",
    "DEC": "NUMERIC",
    "BOOLEAN": "BOOLEAN",
    "REAL": "DOUBLE PRECISION",
    "DOUBLE": "DOUBLE PRECISION",
    "FLOAT": "DOUBLE PRECISION",
    "DATE": "TIMESTAMP",
    "DATETIME": "TIMESTAMP",
    "TIMESTAMP": "TIMESTAMP",
    "BLOB": "BYTEA",
}

# Storage types that keep their parameters.
TYPES_WITH_PARAMS = ["VARCHAR", "CHAR", "NUMERIC"]

# Storage types a table may be created with.
STORAGE_WHITELIST = [
    "TEXT", "VARCHAR", "CHAR", "SMALLINT", "INTEGER", "BIGINT", "NUMERIC", "DOUBLE PRECISION",
    "BOOLEAN", "TIMESTAMP", "BYTEA", "UUID", "JSON", "JSONB", "TIME", "INTERVAL",
]

# Column names safe in DDL.
SAFE_NAME = r"^[a-zA-Z_][a-zA-Z0-9_]*$"

_BASE = r"^([A-Za-z0-9_]+)"
_PARAMS = r"^[A-Za-z0-9_]+(\([^)]*\))"
_WS_EDGE = r"^\s+|\s+$"


def storage_type(source_type: Column) -> Column:
    """Storage type of an upper-case source type, as the fingerprints expect.

    The base is the leading word; parameters are a ``(...)`` directly after it. ``INTEGER(n)``
    and ``INT(n)`` size by ``n``; bases outside the map pass through unchanged; only
    VARCHAR, CHAR and NUMERIC keep parameters. An empty or
    unreadable type is TEXT.
    """
    t = F.trim(source_type)
    base = F.upper(F.regexp_extract(t, _BASE, 1))
    params = F.regexp_extract(t, _PARAMS, 1)
    size = F.regexp_extract(params, r"^\(\s*([0-9]+)\s*\)$", 1)
    mapping = F.create_map(*[x for kv in TYPE_MAP.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    mapped = F.coalesce(F.element_at(mapping, base), base)
    sized = (
        F.when(size == "", F.lit("INTEGER"))
        .when(size.cast("long") <= 2, F.lit("SMALLINT"))
        .when(size.cast("long") <= 4, F.lit("INTEGER"))
        .otherwise(F.lit("BIGINT"))
    )
    return (
        F.when(base == "", F.lit("TEXT"))
        .when(base.isin("INTEGER", "INT") & (params != ""), sized)
        .when(mapped.isin(TYPES_WITH_PARAMS), F.concat(mapped, params))
        .otherwise(mapped)
    )


def canonical_storage_type(t: Column) -> Column:
    """Storage type with ``BPCHAR`` read as ``CHAR``, for comparing stored and declared types."""
    return F.regexp_replace(t, r"^BPCHAR", "CHAR")


def parse_key_text(text: Column) -> Column:
    """Key names from a JSON list, a ``{"keys": [...]}`` object or comma-separated text.

    Names are trimmed and lower-cased, empty names dropped, order kept. NULL text gives [].
    """
    v = F.try_parse_json(text)
    as_list = F.try_variant_get(v, "$", "array<string>")
    as_obj = F.try_variant_get(v, "$.keys", "array<string>")
    raw = F.coalesce(as_list, as_obj, F.split(text, ","), F.array().cast("array<string>"))
    names = F.transform(raw, lambda x: F.lower(F.regexp_replace(x, _WS_EDGE, "")))
    return F.filter(names, lambda x: x.isNotNull() & (x != ""))


def parsed_definitions(defs: DataFrame) -> DataFrame:
    """Definitions with ``entries``: the ordered, kept (ordinal, column_name, source_type, target_type).

    Entries are split on commas outside parentheses, trimmed, split at the first whitespace
    run into name and type, upper-cased; typeless entries and lineage columns are dropped.
    """
    raw = F.split(F.col("definition"), ENTRY_SPLIT)
    items = F.transform(
        raw,
        lambda e: F.struct(
            F.upper(F.regexp_extract(F.trim(e), r"^(\S+)", 1)).alias("n"),
            F.upper(F.regexp_extract(F.trim(e), r"^\S+\s+(.*)$", 1)).alias("t"),
        ),
    )
    kept = F.filter(items, lambda s: (s["t"] != "") & ~s["n"].isin(LINEAGE_NAMES))
    numbered = F.transform(
        kept,
        lambda s, i: F.struct(
            (i + 1).cast("int").alias("ordinal"),
            s["n"].alias("column_name"),
            s["t"].alias("source_type"),
            storage_type(s["t"]).alias("target_type"),
        ),
    )
    return defs.where(F.col("definition").isNotNull()).withColumn("entries", numbered)


def explode_definitions(defs: DataFrame) -> DataFrame:
    """One row per kept column of every fetched definition; ``no columns`` as an error row."""
    p = parsed_definitions(defs)
    empty = F.array(
        F.struct(
            F.lit(0).alias("ordinal"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("source_type"),
            F.lit(None).cast("string").alias("target_type"),
        )
    )
    p = p.withColumn("_e", F.explode(F.when(F.size("entries") > 0, F.col("entries")).otherwise(empty)))
    return p.select(
        "def_id",
        "table_name",
        F.col("_e.ordinal").alias("ordinal"),
        F.col("_e.column_name").alias("column_name"),
        F.col("_e.source_type").alias("source_type"),
        F.when(F.col("_e.ordinal") == 0, F.lit("no columns")).otherwise(F.lit(None).cast("string")).alias("error"),
    )


def map_types(defs: DataFrame) -> DataFrame:
    """Every declared column with its storage type."""
    p = parsed_definitions(defs).withColumn("_e", F.explode("entries"))
    return p.select(
        "def_id", "table_name",
        F.col("_e.ordinal").alias("ordinal"),
        F.col("_e.column_name").alias("column_name"),
        F.col("_e.source_type").alias("source_type"),
        F.col("_e.target_type").alias("target_type"),
    )


def validate_catalog(mapped: DataFrame) -> DataFrame:
    """Unsafe names, types outside the storage whitelist, and NUMERIC precision above 38."""
    base = F.trim(F.regexp_extract(F.col("target_type"), r"^([^(]*)", 1))
    precision = F.regexp_extract(F.col("target_type"), r"^NUMERIC\s*\(\s*([0-9]+)", 1)
    rules = F.array(
        F.when(~F.lower(F.col("column_name")).rlike(SAFE_NAME), F.lit("name")),
        F.when(~base.isin(STORAGE_WHITELIST), F.lit("type")),
        F.when((precision != "") & (precision.cast("long") > 38), F.lit("precision")),
    )
    return mapped.withColumn("rule", F.explode(F.filter(rules, lambda r: r.isNotNull()))).select(
        "def_id", "table_name", "ordinal", "column_name", "target_type", "rule"
    )


def latest_per_table(defs: DataFrame, only_with_columns: bool = False) -> DataFrame:
    """Each table's latest definition row (greatest fetched_at, then def_id)."""
    d = parsed_definitions(defs).where(F.size("entries") > 0) if only_with_columns else defs
    cols = d.columns
    g = d.groupBy("table_name").agg(F.max(F.struct("fetched_at", "def_id", *[c for c in cols if c not in ("table_name", "fetched_at", "def_id")])).alias("_m"))
    return g.select("table_name", *[F.col(f"_m.{c}").alias(c) for c in cols if c != "table_name"]).select(*cols)


def resolve_keys(registry: DataFrame, defs: DataFrame) -> DataFrame:
    """Key columns per registry table: configured keys win when they yield a name."""
    latest = latest_per_table(defs.select("table_name", "fetched_at", "def_id", "keys_raw"))
    j = registry.select("table_name", "primary_key").join(latest.select("table_name", "keys_raw"), "table_name", "left")
    configured = parse_key_text(F.col("primary_key"))
    provider = parse_key_text(F.col("keys_raw"))
    return j.select(
        "table_name",
        F.when(F.size(configured) > 0, configured).otherwise(provider).alias("keys"),
        F.when(F.size(configured) > 0, F.lit("configured"))
        .when(F.size(provider) > 0, F.lit("provider"))
        .otherwise(F.lit("none"))
        .alias("origin"),
    )


def _fingerprint(entries: Column, type_field: str, keys: Column) -> Column:
    cols = F.array_join(F.transform(entries, lambda e: F.concat(e["column_name"], F.lit(":"), e[type_field])), ",")
    k = F.array_sort(F.transform(keys, lambda x: F.lower(F.regexp_replace(x, _WS_EDGE, ""))))
    k_text = F.when(F.size(k) == 0, F.lit("NO_PRIMARY_KEY")).otherwise(F.array_join(k, ","))
    return F.sha2(F.concat(F.lit("COLUMNS:"), cols, F.lit("|PRIMARY_KEYS:"), k_text), 256)


def schema_fingerprints(defs: DataFrame, resolved: DataFrame) -> DataFrame:
    """hash_api (source types, provider keys) and hash_local (storage types, resolved keys).

    One row per definition with at least one column.
    """
    p = parsed_definitions(defs).where(F.size("entries") > 0)
    j = p.join(resolved.select("table_name", F.col("keys").alias("_resolved")), "table_name", "left")
    return j.select(
        "def_id",
        "table_name",
        _fingerprint(F.col("entries"), "source_type", parse_key_text(F.col("keys_raw"))).alias("hash_api"),
        _fingerprint(F.col("entries"), "target_type", F.coalesce(F.col("_resolved"), F.array().cast("array<string>"))).alias("hash_local"),
        F.size("entries").cast("int").alias("column_count"),
    )


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _differs(stored: Column, new: Column) -> Column:
    return ~(stored.isNotNull() & new.isNotNull() & (stored == new))


def drift_status(registry: DataFrame, defs: DataFrame) -> DataFrame:
    """Per registry table: latest definition state, new hashes, and ready/blocked/pending/error.

    Columns: table_name, status, cause, stored_api, stored_local, new_api, new_local,
    column_count and the registry columns feed and enabled.
    """
    latest = latest_per_table(defs)
    resolved = resolve_keys(registry, defs)
    prints = schema_fingerprints(latest, resolved).drop("table_name")
    j = (
        registry.select("table_name", "feed", "enabled", "fingerprint_api", "fingerprint_local")
        .join(latest.select("table_name", "def_id", "definition", "fetch_error"), "table_name", "left")
        .join(prints, "def_id", "left")
    )
    pending = F.col("def_id").isNull() | F.col("fetch_error").isNotNull() | F.col("definition").isNull()
    no_cols = F.col("hash_api").isNull()
    first = _blank(F.col("fingerprint_api")) & _blank(F.col("fingerprint_local"))
    api_d = _differs(F.col("fingerprint_api"), F.col("hash_api"))
    loc_d = _differs(F.col("fingerprint_local"), F.col("hash_local"))
    status = (
        F.when(pending, F.lit("pending"))
        .when(no_cols, F.lit("error"))
        .when(first | (~api_d & ~loc_d), F.lit("ready"))
        .otherwise(F.lit("blocked"))
    )
    cause = F.when(
        status == "blocked",
        F.when(api_d & loc_d, F.lit("both")).when(api_d, F.lit("source")).otherwise(F.lit("local")),
    )
    return j.select(
        "table_name",
        status.alias("status"),
        cause.alias("cause"),
        F.col("fingerprint_api").alias("stored_api"),
        F.col("fingerprint_local").alias("stored_local"),
        F.when(~pending, F.col("hash_api")).alias("new_api"),
        F.when(~pending, F.col("hash_local")).alias("new_local"),
        F.when(pending, F.lit(None).cast("int")).otherwise(F.coalesce(F.col("column_count"), F.lit(0))).alias("column_count"),
        "feed",
        "enabled",
        first.alias("first_setup"),
    )


def schema_drift(registry: DataFrame, defs: DataFrame) -> DataFrame:
    """ready / blocked / pending per registry table, keeping stored and new hashes."""
    d = drift_status(registry, defs)
    # A definition that keeps no column yields no fingerprint, so neither stored hash matches.
    err = F.col("status") == "error"
    status = F.when(err, F.when(F.col("first_setup"), F.lit("ready")).otherwise(F.lit("blocked"))).otherwise(F.col("status"))
    cause = F.when(err & ~F.col("first_setup"), F.lit("both")).otherwise(F.col("cause"))
    return d.select("table_name", status.alias("status"), cause.alias("cause"), "stored_api", "stored_local", "new_api", "new_local")


def _ordered_versions(defs: DataFrame) -> DataFrame:
    """Definitions with columns, each with the def_id of the table's previous such version."""
    p = parsed_definitions(defs).where(F.size("entries") > 0)
    w = Window.partitionBy("table_name").orderBy("fetched_at", "def_id")
    return p.withColumn("prev_def_id", F.lag("def_id").over(w)).withColumn("version", F.row_number().over(w))


def schema_diff(defs: DataFrame) -> DataFrame:
    """Columns added (+), removed (-) or retyped (~) between consecutive versions of a table.

    The window runs over a table's versions, which are few per table; column rows are then
    compared by a full outer join on (newer version, column name).
    """
    v = _ordered_versions(defs)
    cols = v.select("def_id", "table_name", "prev_def_id", F.explode("entries").alias("_e")).select(
        "def_id", "table_name", "prev_def_id",
        F.col("_e.column_name").alias("column_name"),
        canonical_storage_type(F.col("_e.target_type")).alias("t"),
    )
    pairs = v.where(F.col("prev_def_id").isNotNull()).select("def_id", "prev_def_id", "table_name")
    newer = cols.join(pairs.select("def_id"), "def_id", "left_semi").select(
        "def_id", "table_name", "column_name", F.col("t").alias("new_type"))
    older = (
        cols.select(F.col("def_id").alias("prev_def_id"), "column_name", F.col("t").alias("old_type"))
        .join(pairs, "prev_def_id")
        .select("def_id", "table_name", "column_name", "old_type")
    )
    j = newer.join(older, ["def_id", "table_name", "column_name"], "full_outer")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("+"))
        .when(F.col("new_type").isNull(), F.lit("-"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("~"))
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "def_id", "table_name", "column_name", "change", "old_type", "new_type"
    )


def missing_columns(defs: DataFrame) -> DataFrame:
    """Column names present in only one of each table's first and latest versions."""
    p = parsed_definitions(defs).where(F.size("entries") > 0)
    g = p.groupBy("table_name").agg(
        F.min(F.struct("fetched_at", "def_id", "entries")).alias("_first"),
        F.max(F.struct("fetched_at", "def_id", "entries")).alias("_last"),
    ).where(F.col("_first.def_id") != F.col("_last.def_id"))
    names_first = F.array_distinct(F.transform(F.col("_first.entries"), lambda e: F.upper(e["column_name"])))
    names_last = F.array_distinct(F.transform(F.col("_last.entries"), lambda e: F.upper(e["column_name"])))
    rows = F.concat(
        F.transform(F.array_except(names_first, names_last), lambda n: F.struct(n.alias("column_name"), F.lit("first_only").alias("side"))),
        F.transform(F.array_except(names_last, names_first), lambda n: F.struct(n.alias("column_name"), F.lit("latest_only").alias("side"))),
    )
    return g.select("table_name", F.explode(rows).alias("_r")).select("table_name", "_r.column_name", "_r.side")
