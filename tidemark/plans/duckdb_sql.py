"""DuckDB statements of what some jobs return, used to test the Spark jobs.

Each statement reads the input tables as views named after them. The journal statements
spell out the typing rules of the journal's declared definition (CHAR columns right-trimmed,
lengths, plain decimals fitting NUMERIC(23,2), ``yyyyMMdd`` dates, non-NULL keys), the
reduction to one row per key and the keyed merge, independently of the Spark code.
"""

_DATE_OK = "({c} IS NULL OR (regexp_full_match({c}, '[0-9]{{8}}') AND try_strptime({c}, '%Y%m%d') IS NOT NULL))"
_LEN = "({c} IS NULL OR length({e}) <= {n})"


def typed_journal_sql(extra: str = "", where: str = "TRUE") -> str:
    """Rows of journal_extract typed to the stored types, with ``ok`` when no rule fails."""
    return f"""
typed AS (
  SELECT batch_no,{extra}
         rtrim(rclnt) AS rclnt, rtrim(rbukrs) AS rbukrs, gjahr, belnr, rtrim(docln) AS docln,
         racct, rcntr, ps_posid,
         TRY_CAST(trim(hsl) AS DECIMAL(23,2)) AS hsl,
         rtrim(rhcur) AS rhcur,
         CAST(try_strptime(budat, '%Y%m%d') AS TIMESTAMP) AS budat,
         CAST(try_strptime(cpudt, '%Y%m%d') AS TIMESTAMP) AS cpudt,
         usnam, sgtxt,
         (rclnt IS NOT NULL AND rbukrs IS NOT NULL AND gjahr IS NOT NULL AND belnr IS NOT NULL AND docln IS NOT NULL
          AND {_LEN.format(c='rclnt', e='rtrim(rclnt)', n=3)} AND {_LEN.format(c='rbukrs', e='rtrim(rbukrs)', n=4)}
          AND {_LEN.format(c='belnr', e='belnr', n=10)} AND {_LEN.format(c='docln', e='rtrim(docln)', n=6)}
          AND {_LEN.format(c='racct', e='racct', n=10)} AND {_LEN.format(c='rcntr', e='rcntr', n=10)}
          AND {_LEN.format(c='ps_posid', e='ps_posid', n=24)} AND {_LEN.format(c='rhcur', e='rtrim(rhcur)', n=5)}
          AND {_LEN.format(c='usnam', e='usnam', n=12)}
          AND (hsl IS NULL OR (regexp_full_match(trim(hsl), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                               AND TRY_CAST(trim(hsl) AS DECIMAL(23,2)) IS NOT NULL))
          AND {_DATE_OK.format(c='budat')} AND {_DATE_OK.format(c='cpudt')}) AS ok
  FROM journal_extract
  WHERE {where}
)"""


TYPED_JOURNAL = typed_journal_sql()

_K = "rclnt, rbukrs, gjahr, belnr, docln"
_B = "racct, rcntr, ps_posid, hsl, rhcur, budat, cpudt, usnam, sgtxt"


def _incoming(typed: str) -> str:
    """One incoming row per key: the latest batch, copies once, ambiguous keys left out."""
    return f"""{typed},
valid AS (SELECT DISTINCT batch_no, {_K}, {_B} FROM typed WHERE ok),
latest AS (SELECT * FROM valid QUALIFY batch_no = max(batch_no) OVER (PARTITION BY {_K})),
incoming AS (SELECT {_K}, {_B} FROM latest QUALIFY count(*) OVER (PARTITION BY {_K}) = 1)"""


INCOMING_JOURNAL = _incoming(TYPED_JOURNAL)
# Delta rows: delta text on or after 2024-07-01 (a valid yyyyMMdd compares as text like a date).
INCOMING_DELTA_JOURNAL = _incoming(typed_journal_sql(where="cpudt >= '20240701'"))


def _merged(source: str, protected: str | None, incoming: str = INCOMING_JOURNAL) -> str:
    guard = "FALSE" if protected is None else f"coalesce(l_source <> '{protected}', FALSE) = FALSE"
    take = "a IN ('insert', 'update')"
    sides = ", ".join(f"l.{c} AS l_{c}, i.{c} AS i_{c}" for c in _B.split(", "))
    cols = ",\n       ".join(f"CASE WHEN {take} THEN i_{c} ELSE l_{c} END AS {c}" for c in _B.split(", "))
    return f"""WITH {incoming},
j AS (
  SELECT {_K}, {sides}, l._source AS l_source, l._imported_at AS l_imported_at,
         l.rclnt IS NOT NULL AS l_here, i.rclnt IS NOT NULL AS i_here
  FROM journal_live l FULL OUTER JOIN incoming i USING ({_K})
),
a AS (
  SELECT *, CASE WHEN NOT l_here THEN 'insert' WHEN NOT i_here THEN 'keep'
                 WHEN {guard} THEN 'skip' ELSE 'update' END AS a
  FROM j
)
SELECT {_K},
       {cols},
       CASE WHEN a = 'insert' THEN '{source}' ELSE l_source END AS _source,
       CASE WHEN {take} THEN TIMESTAMP '2025-01-01 00:00:00' ELSE l_imported_at END AS _imported_at,
       a AS _action
FROM a"""


UPSERT_JOURNAL = _merged("primary", None)
GUARDED_UPSERT_JOURNAL = _merged("legacy", "primary")
FULL_LOAD_JOURNAL = f"SELECT * EXCLUDE (_action) FROM ({UPSERT_JOURNAL})"
MERGE_COUNTS_JOURNAL = f"""SELECT count(*) FILTER (WHERE _action <> 'keep') AS fetched,
       count(*) FILTER (WHERE _action = 'insert') AS inserted,
       count(*) FILTER (WHERE _action = 'update') AS updated,
       count(*) FILTER (WHERE _action = 'skip') AS skipped,
       count(*) FILTER (WHERE _action = 'keep') AS kept
FROM ({GUARDED_UPSERT_JOURNAL})"""
PURGE_AND_RELOAD_JOURNAL = f"""WITH {INCOMING_JOURNAL}
SELECT {_K}, {_B}, 'primary' AS _source, TIMESTAMP '2025-01-01 00:00:00' AS _imported_at FROM incoming"""

IMPORT_SUMMARY = """SELECT run_id, count(*) AS tables_processed, count(*) FILTER (WHERE status = 'success') AS tables_successful,
       CAST(coalesce(sum(rows_fetched), 0) AS BIGINT) AS fetched, CAST(coalesce(sum(rows_inserted), 0) AS BIGINT) AS inserted,
       CAST(coalesce(sum(rows_updated), 0) AS BIGINT) AS updated, CAST(coalesce(sum(rows_skipped), 0) AS BIGINT) AS skipped
FROM load_runs GROUP BY run_id"""

_STRIP = "regexp_replace(coalesce(CAST({c} AS VARCHAR), ''), '^\\s+|\\s+$', '', 'g')"
DUPLICATE_KEYS_JOURNAL = "SELECT " + " || '|' || ".join(
    f"'{c}=' || {_STRIP.format(c=c)}" for c in _K.split(", ")) + " AS label, count(*) AS rows FROM journal_extract GROUP BY ALL HAVING count(*) > 1"

STAMP_LINEAGE_JOURNAL = "SELECT *, 'primary' AS _source, TIMESTAMP '2025-01-01 00:00:00' AS _imported_at FROM journal_extract"
PUBLIC_PROJECTION_JOURNAL = "SELECT * EXCLUDE (_source, _imported_at) FROM journal_live"
DELTA_FILTER_JOURNAL = "SELECT * FROM journal_extract WHERE cpudt >= '20240701'"

COST_CENTRE_PROJECTS = """SELECT c.bukrs, c.kostl, c.datbi, p.posid FROM cost_centres c JOIN wbs_elements p ON c.bukrs = p.bukrs
WHERE c.datbi > TIMESTAMP '2024-07-01 00:00:00'"""
PROFIT_CENTRE_POSTINGS = """SELECT c.prctr, CAST(sum(j.hsl) AS DECIMAL(38,2)) AS total_amount, count(*) AS postings
FROM journal_live j JOIN cost_centres c ON c.kostl = j.rcntr AND j.budat BETWEEN c.datab AND c.datbi
WHERE c.prctr IS NOT NULL GROUP BY c.prctr"""

LOAD_HISTORY_JOURNAL = """SELECT CAST(_imported_at AS DATE) AS load_day, count(*) AS rows FROM journal_live
GROUP BY 1 ORDER BY 1 DESC NULLS LAST LIMIT 30"""

STALE_TABLES = """WITH r AS (
  SELECT table_name, max(started_at) FILTER (WHERE status = 'success') AS last_success, max(started_at) AS last_attempt,
         arg_max(status, (started_at, load_id)) AS last_status FROM load_runs GROUP BY table_name)
SELECT g.table_name, r.last_success, r.last_attempt, r.last_status
FROM table_registry g LEFT JOIN r USING (table_name)
WHERE g.enabled AND (r.last_success IS NULL OR r.last_success < TIMESTAMP '2024-12-25 00:00:00')"""

VALUE_RECONCILIATION_JOURNAL = f"""WITH a AS ({FULL_LOAD_JOURNAL}),
u AS (SELECT rbukrs, gjahr, rhcur, hsl, 0 AS side FROM journal_live UNION ALL SELECT rbukrs, gjahr, rhcur, hsl, 1 FROM a)
SELECT rbukrs, gjahr, rhcur,
       CAST(coalesce(sum(hsl) FILTER (WHERE side = 0), 0) AS DECIMAL(38,2)) AS before_amount,
       CAST(coalesce(sum(hsl) FILTER (WHERE side = 1), 0) AS DECIMAL(38,2)) AS after_amount,
       CAST(coalesce(sum(hsl) FILTER (WHERE side = 1), 0) - coalesce(sum(hsl) FILTER (WHERE side = 0), 0) AS DECIMAL(38,2)) AS difference,
       count(*) FILTER (WHERE side = 0) AS before_lines, count(*) FILTER (WHERE side = 1) AS after_lines
FROM u GROUP BY ALL"""

DELTA_LOAD_JOURNAL = f"SELECT * EXCLUDE (_action) FROM ({_merged('primary', None, INCOMING_DELTA_JOURNAL)})"
SOURCE_MIX_AFTER_DELTA = f"""SELECT _source, rbukrs, count(*) AS lines, CAST(sum(hsl) AS DECIMAL(38,2)) AS total_hsl,
       max(_imported_at) AS last_import FROM ({DELTA_LOAD_JOURNAL}) GROUP BY ALL"""

_OTHERS = sorted(["batch_no", "extracted_at", "racct", "rcntr", "ps_posid", "hsl", "rhcur", "budat", "cpudt", "usnam", "sgtxt"])
_NORM = ", ".join(f"{_STRIP.format(c=c)} AS k_{c}" for c in _K.split(", "))
_LABEL = " || '|' || ".join(f"'{c}=' || k_{c}" for c in _K.split(", "))
DUPLICATE_COLUMN_DIFF_JOURNAL = f"""WITH n AS (SELECT {_NORM}, * FROM journal_extract),
g AS (SELECT {_LABEL} AS label, count(*) AS rows,
             {", ".join(f"(count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*))) AS d_{c}" for c in _OTHERS)}
      FROM n GROUP BY k_rclnt, k_rbukrs, k_gjahr, k_belnr, k_docln HAVING count(*) > 1)
SELECT label, rows,
       coalesce(nullif(concat_ws(',', {", ".join(f"CASE WHEN d_{c} THEN '{c}' END" for c in _OTHERS)}), ''), 'identical') AS differing,
       count(*) OVER () AS total_groups, CAST(sum(rows) OVER () AS BIGINT) AS total_rows
FROM g"""

LATEST_PER_KEY_JOURNAL = f"""SELECT DISTINCT * FROM journal_extract
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY {_K})"""

WHITESPACE_KEY_COLLISIONS = f"""WITH u AS (
  SELECT rclnt, rbukrs, CAST(gjahr AS VARCHAR) AS gjahr, belnr, docln FROM journal_extract
  UNION ALL SELECT rclnt, rbukrs, gjahr, belnr, docln FROM legacy_extract),
r AS (SELECT {_NORM}, rclnt, rbukrs, gjahr, belnr, docln, count(*) AS n FROM u GROUP BY ALL)
SELECT {_LABEL} AS label, count(*) AS raw_keys, CAST(sum(n) AS BIGINT) AS rows FROM r
GROUP BY k_rclnt, k_rbukrs, k_gjahr, k_belnr, k_docln HAVING count(*) > 1"""

LOOKUP_BY_KEY_JOURNAL = f"""WITH w AS (SELECT DISTINCT {_K} FROM journal_live WHERE _source IS NULL)
SELECT 'incoming' AS side, {_K}, hsl, batch_no FROM journal_extract JOIN w USING ({_K})
UNION ALL
SELECT 'stored' AS side, {_K}, CAST(hsl AS VARCHAR) AS hsl, CAST(NULL AS BIGINT) AS batch_no FROM journal_live JOIN w USING ({_K})"""

DELTA_MISS_AUDIT_JOURNAL = f"""WITH d AS (SELECT DISTINCT CAST(extracted_at AS DATE) AS day FROM journal_extract),
w AS (SELECT day, lag(day) OVER (ORDER BY day) AS wm FROM d),
r AS (SELECT *, CAST(extracted_at AS DATE) AS arrival_day,
             CASE WHEN regexp_full_match(cpudt, '[0-9]{{8}}') THEN CAST(try_strptime(cpudt, '%Y%m%d') AS DATE) END AS cp
      FROM journal_extract)
SELECT batch_no, {_K}, cpudt, arrival_day, CAST(wm - cp AS INTEGER) AS days_late
FROM r JOIN w ON r.arrival_day = w.day
WHERE w.wm IS NOT NULL AND (cp IS NULL OR cp < w.wm)"""

DELTA_VIA_HEADER_JOURNAL = f"""WITH h AS (SELECT rclnt, rbukrs, gjahr, belnr FROM journal_extract GROUP BY ALL HAVING max(cpudt) >= '20240701')
SELECT batch_no, {_K}, racct, rcntr, ps_posid, hsl, rhcur, budat, usnam, sgtxt
FROM journal_extract JOIN h USING (rclnt, rbukrs, gjahr, belnr) WHERE cpudt IS NULL"""

_ALL = _B.split(", ") + ["_source", "_imported_at"]
RELEASE_ROW_DIFF_JOURNAL = f"""WITH n AS ({FULL_LOAD_JOURNAL}),
j AS (SELECT {_K}, {", ".join(f"o.{c} AS o_{c}, n.{c} AS n_{c}" for c in _ALL)},
             o.rclnt IS NOT NULL AS o_here, n.rclnt IS NOT NULL AS n_here
      FROM journal_live o FULL OUTER JOIN n USING ({_K})),
c AS (SELECT *, concat_ws(',', {", ".join(f"CASE WHEN o_{c} IS DISTINCT FROM n_{c} THEN '{c}' END" for c in sorted(_ALL))}) AS cols FROM j)
SELECT {_K}, CASE WHEN NOT o_here THEN 'added' WHEN NOT n_here THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o_here AND n_here THEN cols END AS columns
FROM c WHERE NOT o_here OR NOT n_here OR cols <> ''"""


def _as_text(side: str, c: str) -> str:
    if c in ("budat", "cpudt"):
        return f"strftime({side}.{c}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({side}.{c} AS VARCHAR)"


CONFLICT_DIFF_JOURNAL = f"""WITH {INCOMING_JOURNAL},
j AS (SELECT {_K}, l.rclnt IS NOT NULL AS here,
             [{", ".join(f"{{'column_name': '{c}', 'old_value': {_as_text('l', c)}, 'new_value': {_as_text('i', c)}, 'd': l.{c} IS DISTINCT FROM i.{c}}}" for c in _B.split(", "))}] AS arr
      FROM incoming i LEFT JOIN journal_live l USING ({_K})),
x AS (SELECT *, len(list_filter(arr, lambda e: e.d)) AS nd FROM j)
SELECT {_K}, 'absent' AS outcome, NULL AS column_name, NULL AS old_value, NULL AS new_value FROM x WHERE NOT here
UNION ALL
SELECT {_K}, 'identical', NULL, NULL, NULL FROM x WHERE here AND nd = 0
UNION ALL
SELECT {_K}, 'changed', e.column_name, e.old_value, e.new_value
FROM (SELECT {_K}, unnest(list_filter(arr, lambda e: e.d)) AS e FROM x WHERE here AND nd > 0)"""

# Query name -> statement.
QUERIES: dict[str, str] = {
    "upsert": UPSERT_JOURNAL,
    "guarded_upsert": GUARDED_UPSERT_JOURNAL,
    "full_load_journal": FULL_LOAD_JOURNAL,
    "merge_counts": MERGE_COUNTS_JOURNAL,
    "purge_and_reload": PURGE_AND_RELOAD_JOURNAL,
    "import_summary": IMPORT_SUMMARY,
    "duplicate_keys": DUPLICATE_KEYS_JOURNAL,
    "stamp_lineage": STAMP_LINEAGE_JOURNAL,
    "public_projection": PUBLIC_PROJECTION_JOURNAL,
    "delta_filter": DELTA_FILTER_JOURNAL,
    "view_join_filter": COST_CENTRE_PROJECTS,
    "view_join_aggregate": PROFIT_CENTRE_POSTINGS,
    "load_history": LOAD_HISTORY_JOURNAL,
    "stale_tables": STALE_TABLES,
    "value_reconciliation": VALUE_RECONCILIATION_JOURNAL,
    "delta_load_journal": DELTA_LOAD_JOURNAL,
    "source_mix_after_delta": SOURCE_MIX_AFTER_DELTA,
    "duplicate_column_diff": DUPLICATE_COLUMN_DIFF_JOURNAL,
    "latest_per_key": LATEST_PER_KEY_JOURNAL,
    "whitespace_key_collisions": WHITESPACE_KEY_COLLISIONS,
    "lookup_by_key": LOOKUP_BY_KEY_JOURNAL,
    "delta_miss_audit": DELTA_MISS_AUDIT_JOURNAL,
    "delta_via_header": DELTA_VIA_HEADER_JOURNAL,
    "release_row_diff": RELEASE_ROW_DIFF_JOURNAL,
    "conflict_diff": CONFLICT_DIFF_JOURNAL,
}


# --- Catalog -------------------------------------------------------------------------------

# Definition entries in order: commas inside one level of parentheses are protected first.
_ENTRIES = """entries AS (
  SELECT def_id, table_name, fetched_at, keys_raw, fetch_error,
         trim(replace(unnest(string_split(regexp_replace(definition, '\\(([^()]*),([^()]*)\\)', '(\\1;\\2)', 'g'), ',')), ';', ',')) AS e,
         generate_subscripts(string_split(regexp_replace(definition, '\\(([^()]*),([^()]*)\\)', '(\\1;\\2)', 'g'), ','), 1) AS idx
  FROM table_definitions WHERE definition IS NOT NULL
),
parts AS (
  SELECT def_id, table_name, idx, upper(regexp_extract(e, '^(\\S+)', 1)) AS column_name,
         upper(regexp_extract(e, '^\\S+\\s+(.*)$', 1)) AS source_type FROM entries
),
kept AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY def_id ORDER BY idx) AS INTEGER) AS ordinal FROM parts
  WHERE source_type <> '' AND column_name NOT IN ('_SOURCE', '_IMPORTED_AT')
)"""

EXPLODE_DEFINITIONS = f"""WITH {_ENTRIES}
SELECT def_id, table_name, ordinal, column_name, source_type, CAST(NULL AS VARCHAR) AS error FROM kept
UNION ALL
SELECT def_id, table_name, 0, NULL, NULL, 'no columns' FROM table_definitions d
WHERE definition IS NOT NULL AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.def_id = d.def_id)"""

_TYPE_CASE = """CASE
  WHEN base = '' THEN 'TEXT'
  WHEN base IN ('INTEGER', 'INT') AND params <> '' THEN
       CASE WHEN NOT regexp_full_match(params, '\\(\\s*[0-9]+\\s*\\)') THEN 'INTEGER'
            WHEN CAST(regexp_extract(params, '([0-9]+)', 1) AS BIGINT) <= 2 THEN 'SMALLINT'
            WHEN CAST(regexp_extract(params, '([0-9]+)', 1) AS BIGINT) <= 4 THEN 'INTEGER' ELSE 'BIGINT' END
  WHEN mapped IN ('INTEGER', 'SMALLINT', 'BIGINT', 'TIMESTAMP', 'TEXT', 'DOUBLE PRECISION', 'BYTEA', 'BOOLEAN') THEN mapped
  ELSE mapped || params END"""

_MAPPED = f"""mapped_types AS (
  SELECT *, {_TYPE_CASE} AS target_type FROM (
    SELECT *, CASE base
        WHEN 'TEXT' THEN 'TEXT' WHEN 'CLOB' THEN 'TEXT' WHEN 'VARCHAR' THEN 'VARCHAR' WHEN 'NVARCHAR' THEN 'VARCHAR'
        WHEN 'CHAR' THEN 'CHAR' WHEN 'CHARACTER' THEN 'CHAR' WHEN 'NCHAR' THEN 'CHAR' WHEN 'INTEGER' THEN 'INTEGER'
        WHEN 'TINYINT' THEN 'SMALLINT' WHEN 'SMALLINT' THEN 'SMALLINT' WHEN 'MEDIUMINT' THEN 'INTEGER'
        WHEN 'BIGINT' THEN 'BIGINT' WHEN 'INT2' THEN 'SMALLINT' WHEN 'INT8' THEN 'BIGINT' WHEN 'NUMERIC' THEN 'NUMERIC'
        WHEN 'DECIMAL' THEN 'NUMERIC' WHEN 'DEC' THEN 'NUMERIC' WHEN 'BOOLEAN' THEN 'BOOLEAN'
        WHEN 'REAL' THEN 'DOUBLE PRECISION' WHEN 'DOUBLE' THEN 'DOUBLE PRECISION' WHEN 'FLOAT' THEN 'DOUBLE PRECISION'
        WHEN 'DATE' THEN 'TIMESTAMP' WHEN 'DATETIME' THEN 'TIMESTAMP' WHEN 'TIMESTAMP' THEN 'TIMESTAMP'
        WHEN 'BLOB' THEN 'BYTEA' ELSE base END AS mapped
    FROM (SELECT *, upper(regexp_extract(trim(source_type), '^([A-Za-z0-9_]+)', 1)) AS base,
                 regexp_extract(trim(source_type), '^[A-Za-z0-9_]+(\\([^)]*\\))', 1) AS params FROM kept)))"""

MAP_TYPES = f"""WITH {_ENTRIES}, {_MAPPED}
SELECT def_id, table_name, ordinal, column_name, source_type, target_type FROM mapped_types"""

VALIDATE_CATALOG = f"""WITH {_ENTRIES}, {_MAPPED},
r AS (
  SELECT *, trim(regexp_extract(target_type, '^([^(]*)', 1)) AS b,
         regexp_extract(target_type, '^NUMERIC\\s*\\(\\s*([0-9]+)', 1) AS p FROM mapped_types)
SELECT def_id, table_name, ordinal, column_name, target_type, 'name' AS rule FROM r
WHERE NOT regexp_full_match(lower(column_name), '[a-zA-Z_][a-zA-Z0-9_]*')
UNION ALL
SELECT def_id, table_name, ordinal, column_name, target_type, 'type' FROM r
WHERE b NOT IN ('TEXT', 'VARCHAR', 'CHAR', 'SMALLINT', 'INTEGER', 'BIGINT', 'NUMERIC', 'DOUBLE PRECISION',
                'BOOLEAN', 'TIMESTAMP', 'BYTEA', 'UUID', 'JSON', 'JSONB', 'TIME', 'INTERVAL')
UNION ALL
SELECT def_id, table_name, ordinal, column_name, target_type, 'precision' FROM r WHERE p <> '' AND CAST(p AS BIGINT) > 38"""


def _key_list(text: str) -> str:
    raw = (f"CASE WHEN {text} IS NULL THEN []::VARCHAR[] "
           f"WHEN json_valid({text}) AND json_type({text}) = 'ARRAY' THEN json_extract_string({text}, '$[*]') "
           f"WHEN json_valid({text}) AND json_type({text}, '$.keys') = 'ARRAY' THEN json_extract_string({text}, '$.keys[*]') "
           f"ELSE string_split({text}, ',') END")
    return f"list_filter(list_transform({raw}, lambda x: lower(trim(x))), lambda x: x IS NOT NULL AND x <> '')"


_LATEST_DEF = """latest_def AS (SELECT * FROM table_definitions QUALIFY row_number() OVER (
  PARTITION BY table_name ORDER BY fetched_at DESC, def_id DESC) = 1)"""

_RESOLVED = f"""{_LATEST_DEF},
resolved AS (
  SELECT r.table_name, {_key_list('r.primary_key')} AS configured, {_key_list('d.keys_raw')} AS provider
  FROM table_registry r LEFT JOIN latest_def d USING (table_name))"""

RESOLVE_KEYS = f"""WITH {_RESOLVED}
SELECT table_name, CASE WHEN len(configured) > 0 THEN configured ELSE provider END AS keys,
       CASE WHEN len(configured) > 0 THEN 'configured' WHEN len(provider) > 0 THEN 'provider' ELSE 'none' END AS origin
FROM resolved"""

SCHEMA_FINGERPRINT = f"""WITH {_ENTRIES}, {_MAPPED}, {_RESOLVED},
cols AS (
  SELECT def_id, table_name,
         string_agg(column_name || ':' || source_type, ',' ORDER BY ordinal) AS api_cols,
         string_agg(column_name || ':' || target_type, ',' ORDER BY ordinal) AS local_cols
  FROM mapped_types GROUP BY def_id, table_name),
k AS (
  SELECT c.*, list_sort({_key_list('d.keys_raw')}) AS api_keys,
         list_sort(coalesce(CASE WHEN len(r.configured) > 0 THEN r.configured ELSE r.provider END, []::VARCHAR[])) AS local_keys
  FROM cols c JOIN table_definitions d USING (def_id) LEFT JOIN resolved r ON r.table_name = c.table_name)
SELECT def_id, table_name,
       sha256('COLUMNS:' || api_cols || '|PRIMARY_KEYS:' || CASE WHEN len(api_keys) = 0 THEN 'NO_PRIMARY_KEY' ELSE array_to_string(api_keys, ',') END) AS hash_api,
       sha256('COLUMNS:' || local_cols || '|PRIMARY_KEYS:' || CASE WHEN len(local_keys) = 0 THEN 'NO_PRIMARY_KEY' ELSE array_to_string(local_keys, ',') END) AS hash_local
FROM k"""

# --- Status reports ---------------------------------------------------------------------------

_STATUS_ENTRIES = """status_entries AS (
  SELECT poll_id, endpoint, polled_at, body,
         unnest(json_extract(body, '$.status[*]')) AS e,
         generate_subscripts(json_extract(body, '$.status[*]'), 1) AS pos
  FROM status_reports
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.status') = 'ARRAY'),
usable AS (SELECT * FROM status_entries WHERE json_type(e) = 'OBJECT'
           AND json_extract_string(e, '$.name') IS NOT NULL AND json_extract_string(e, '$.name') <> '')"""


def _text(j: str, path: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') IS NULL OR json_type({j}, '{path}') = 'NULL' THEN NULL "
            f"WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') "
            f"ELSE CAST(json_extract({j}, '{path}') AS VARCHAR) END")


FLATTEN_STATUS = f"""WITH {_STATUS_ENTRIES.replace("WHERE http_status = 200 AND ", "WHERE ")}
SELECT poll_id, endpoint, upper(json_extract_string(e, '$.name')) AS table_name,
       coalesce(json_extract_string(e, '$.status'), 'UNKNOWN') AS status,
       coalesce(json_extract_string(e, '$.mode'), 'UNKNOWN') AS mode,
       coalesce(TRY_CAST(json_extract_string(e, '$.count') AS BIGINT), 0) AS count,
       coalesce(TRY_CAST(json_extract_string(e, '$.row_size') AS BIGINT), 0) AS row_size,
       {_text('e', '$.finish')} AS finish,
       {_text('body', '$.start')} AS report_start, {_text('body', '$.finish')} AS report_finish
FROM usable
QUALIFY row_number() OVER (PARTITION BY poll_id, upper(json_extract_string(e, '$.name')) ORDER BY pos DESC) = 1"""

DISCOVER_TABLES = f"""WITH {_STATUS_ENTRIES},
c AS (SELECT upper(trim(json_extract_string(e, '$.name'))) AS table_name, poll_id, polled_at FROM usable)
SELECT table_name, min(polled_at) AS first_seen, count(DISTINCT poll_id) AS reports FROM c
WHERE table_name <> '' AND table_name NOT IN (SELECT table_name FROM table_registry)
GROUP BY table_name ORDER BY table_name"""

DISCOVER_AND_REGISTER = f"""WITH {_STATUS_ENTRIES},
c AS (SELECT DISTINCT upper(trim(json_extract_string(e, '$.name'))) AS table_name FROM usable)
SELECT * FROM table_registry
UNION ALL
SELECT table_name, 'primary', FALSE, NULL, NULL, NULL, NULL, 'pending', NULL, TIMESTAMP '2025-01-01 00:00:00'
FROM c WHERE table_name <> '' AND table_name NOT IN (SELECT table_name FROM table_registry)"""

# --- Landing and reports --------------------------------------------------------------------

TEXT_LANDING = """SELECT *, 'legacy' AS _source, TIMESTAMP '2025-01-01 04:00:00' AS _imported_at FROM legacy_extract"""
APPEND_ROWS = """SELECT *, 'legacy' AS _source, TIMESTAMP '2025-01-01 04:00:00' AS _imported_at FROM legacy_extract
UNION ALL SELECT *, 'legacy', TIMESTAMP '2025-01-02 04:00:00' FROM legacy_extract"""
BACKFILL_LINEAGE = """SELECT pspnr, posid, post1, bukrs, erdat, 'primary' AS _source, TIMESTAMP '2025-01-01 00:00:00' AS _imported_at
FROM wbs_elements"""

_RUN_TOTALS = """SELECT run_id,
  count(*) FILTER (WHERE coalesce(rows_fetched, 0) <> 0) AS tables,
  count(*) FILTER (WHERE coalesce(rows_fetched, 0) <> 0 AND status = 'success') AS successful,
  count(*) FILTER (WHERE coalesce(rows_fetched, 0) = 0) AS skipped_tables,
  CAST(coalesce(sum(rows_fetched), 0) AS BIGINT) AS fetched, CAST(coalesce(sum(rows_inserted), 0) AS BIGINT) AS inserted,
  min(started_at) AS started, max(finished_at) AS finished,
  CAST(floor(epoch_us(max(finished_at)) / 1e6 - epoch_us(min(started_at)) / 1e6) AS BIGINT) AS duration_seconds,
  CAST(sum(batches) AS BIGINT) AS batches,
  sum(batch_seconds) FILTER (WHERE batches IS NOT NULL AND batch_seconds IS NOT NULL)
    / nullif(sum(batches) FILTER (WHERE batches IS NOT NULL AND batch_seconds IS NOT NULL), 0) AS mean_batch_seconds
FROM load_runs GROUP BY run_id"""

RUN_REPORT = f"""SELECT run_id, tables, successful, skipped_tables, fetched, inserted, started, finished, duration_seconds,
  CASE WHEN duration_seconds IS NULL THEN NULL
       WHEN duration_seconds >= 3600 THEN format('{{}}h {{}}m', duration_seconds // 3600, (duration_seconds % 3600) // 60)
       WHEN duration_seconds >= 60 THEN format('{{}}m {{}}s', duration_seconds // 60, duration_seconds % 60)
       ELSE format('{{}}s', duration_seconds) END AS duration_text,
  batches, mean_batch_seconds
FROM ({_RUN_TOTALS})"""

TABLE_FRESHNESS = """SELECT * FROM (
  SELECT 'jrnl_line' AS table_name, count(*) AS rows, max(_imported_at) AS last_import FROM journal_live
  UNION ALL SELECT 'ccms', count(*), max(_imported_at) FROM cost_centres
  UNION ALL SELECT 'wbse', count(*), max(_imported_at) FROM wbs_elements)
ORDER BY rows DESC, table_name LIMIT 20"""

# --- Legacy feed ------------------------------------------------------------------------------

_RLEN = "({c} IS NULL OR length(rtrim({c})) <= {n})"
# Legacy rows typed like the primary feed, every text right-trimmed, CHAR keys at full length.
LEGACY_INCOMING = f"""typed_legacy AS (
  SELECT rtrim(rclnt) AS rclnt, rtrim(rbukrs) AS rbukrs, TRY_CAST(trim(gjahr) AS INTEGER) AS gjahr,
         rtrim(belnr) AS belnr, rtrim(docln) AS docln, rtrim(racct) AS racct, rtrim(rcntr) AS rcntr,
         rtrim(ps_posid) AS ps_posid, TRY_CAST(trim(hsl) AS DECIMAL(23,2)) AS hsl, rtrim(rhcur) AS rhcur,
         CAST(try_strptime(budat, '%Y%m%d') AS TIMESTAMP) AS budat, CAST(try_strptime(cpudt, '%Y%m%d') AS TIMESTAMP) AS cpudt,
         rtrim(usnam) AS usnam, rtrim(sgtxt) AS sgtxt,
         (rclnt IS NOT NULL AND rbukrs IS NOT NULL AND gjahr IS NOT NULL AND belnr IS NOT NULL AND docln IS NOT NULL
          AND length(rtrim(rclnt)) = 3 AND length(rtrim(rbukrs)) = 4 AND length(rtrim(docln)) = 6
          AND {_RLEN.format(c='belnr', n=10)} AND {_RLEN.format(c='racct', n=10)} AND {_RLEN.format(c='rcntr', n=10)}
          AND {_RLEN.format(c='ps_posid', n=24)} AND {_RLEN.format(c='rhcur', n=5)} AND {_RLEN.format(c='usnam', n=12)}
          AND regexp_full_match(trim(gjahr), '[+-]?[0-9]+') AND TRY_CAST(trim(gjahr) AS INTEGER) IS NOT NULL
          AND (hsl IS NULL OR (regexp_full_match(trim(hsl), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                               AND TRY_CAST(trim(hsl) AS DECIMAL(23,2)) IS NOT NULL))
          AND {_DATE_OK.format(c='budat')} AND {_DATE_OK.format(c='cpudt')}) AS ok
  FROM legacy_extract),
valid_legacy AS (SELECT DISTINCT {_K}, {_B} FROM typed_legacy WHERE ok),
incoming AS (SELECT * FROM valid_legacy QUALIFY count(*) OVER (PARTITION BY {_K}) = 1)"""


def _legacy_staging() -> str:
    sides = ", ".join(f"l.{c} AS l_{c}, i.{c} AS i_{c}" for c in _B.split(", "))
    cols = ",\n       ".join(f"CASE WHEN a IN ('insert', 'update') THEN i_{c} ELSE l_{c} END AS {c}" for c in _B.split(", "))
    return f"""WITH {LEGACY_INCOMING},
j AS (SELECT {_K}, {sides}, l._source AS l_source, l._imported_at AS l_imported_at,
             l.rclnt IS NOT NULL AS l_here, i.rclnt IS NOT NULL AS i_here
      FROM journal_live l FULL OUTER JOIN incoming i USING ({_K})),
a AS (SELECT *, CASE WHEN NOT l_here THEN 'insert' WHEN NOT i_here THEN 'keep'
                     WHEN coalesce(l_source <> 'primary', FALSE) = FALSE THEN 'skip' ELSE 'update' END AS a FROM j)
SELECT {_K},
       {cols},
       CASE WHEN a = 'insert' THEN 'legacy' ELSE l_source END AS _source,
       CASE WHEN a IN ('insert', 'update') THEN TIMESTAMP '2025-01-01 04:00:00' ELSE l_imported_at END AS _imported_at
FROM a"""


LEGACY_IMPORT_JOURNAL = _legacy_staging()

_PROMOTE_COLS = _B.split(", ") + ["_source", "_imported_at"]
LEGACY_PROMOTE_JOURNAL = f"""WITH staging AS ({LEGACY_IMPORT_JOURNAL}),
promoted AS (SELECT * FROM staging WHERE _source = 'legacy'),
j AS (SELECT {_K}, {", ".join(f"l.{c} AS l_{c}, p.{c} AS p_{c}" for c in _PROMOTE_COLS)},
             l.rclnt IS NOT NULL AS l_here, p.rclnt IS NOT NULL AS p_here
      FROM journal_live l FULL OUTER JOIN promoted p USING ({_K})),
a AS (SELECT *, CASE WHEN NOT l_here THEN 'insert' WHEN NOT p_here THEN 'keep'
                     WHEN coalesce(l__source <> 'primary', FALSE) = FALSE THEN 'skip' ELSE 'update' END AS a FROM j)
SELECT {_K}, {", ".join(f"CASE WHEN a IN ('insert', 'update') THEN p_{c} ELSE l_{c} END AS {c}" for c in _PROMOTE_COLS)}
FROM a"""

FAILED_LOAD_RESTORE = f"""WITH staging AS ({LEGACY_IMPORT_JOURNAL})
SELECT * FROM staging WHERE _source IS DISTINCT FROM 'legacy'
UNION ALL
SELECT * FROM journal_live WHERE _source = 'legacy'"""

# --- Setup and drift ------------------------------------------------------------------------------

_DRIFT = f"""{_LATEST_DEF},
fp AS ({SCHEMA_FINGERPRINT}),
cnt AS (SELECT def_id, CAST(count(*) AS INTEGER) AS n FROM ({MAP_TYPES}) GROUP BY def_id),
d AS (
  SELECT r.table_name, r.feed, r.enabled, r.fingerprint_api AS stored_api, r.fingerprint_local AS stored_local,
         (l.def_id IS NULL OR l.fetch_error IS NOT NULL OR l.definition IS NULL) AS pending,
         fp.hash_api, fp.hash_local, coalesce(cnt.n, 0) AS n,
         (r.fingerprint_api IS NULL OR r.fingerprint_api = '') AND (r.fingerprint_local IS NULL OR r.fingerprint_local = '') AS first_setup
  FROM table_registry r LEFT JOIN latest_def l USING (table_name)
  LEFT JOIN fp ON fp.def_id = l.def_id LEFT JOIN cnt ON cnt.def_id = l.def_id),
e AS (
  SELECT *, NOT (stored_api IS NOT NULL AND hash_api IS NOT NULL AND stored_api = hash_api) AS api_d,
            NOT (stored_local IS NOT NULL AND hash_local IS NOT NULL AND stored_local = hash_local) AS loc_d
  FROM d),
s AS (
  SELECT *, CASE WHEN pending THEN 'pending' WHEN hash_api IS NULL THEN 'error'
                 WHEN first_setup OR (NOT api_d AND NOT loc_d) THEN 'ready' ELSE 'blocked' END AS status
  FROM e)"""

SCHEMA_DRIFT = f"""WITH {_DRIFT}
SELECT table_name,
       CASE WHEN status = 'error' THEN CASE WHEN first_setup THEN 'ready' ELSE 'blocked' END ELSE status END AS status,
       CASE WHEN status = 'error' AND NOT first_setup THEN 'both'
            WHEN status = 'blocked' THEN CASE WHEN api_d AND loc_d THEN 'both' WHEN api_d THEN 'source' ELSE 'local' END END AS cause,
       stored_api, stored_local,
       CASE WHEN NOT pending THEN hash_api END AS new_api, CASE WHEN NOT pending THEN hash_local END AS new_local
FROM s"""

_SETUP = f"""{_DRIFT},
setup AS (
  SELECT table_name, status,
         CASE WHEN status = 'blocked' THEN CASE WHEN api_d AND loc_d THEN 'both' WHEN api_d THEN 'source' ELSE 'local' END END AS cause,
         CASE WHEN NOT pending THEN hash_api END AS hash_api, CASE WHEN NOT pending THEN hash_local END AS hash_local,
         CASE WHEN pending THEN NULL ELSE n END AS column_count, first_setup
  FROM s WHERE enabled AND feed IN ('primary', 'both'))"""

SETUP_STATUS = f"""WITH {_SETUP}
SELECT table_name, status, cause, hash_api, hash_local, column_count FROM setup"""

SETUP_SUMMARY = f"""WITH {_SETUP}
SELECT count(*) FILTER (WHERE status = 'ready') AS ready, count(*) FILTER (WHERE status = 'blocked') AS blocked,
       count(*) FILTER (WHERE status = 'ready' AND first_setup) AS created,
       count(*) FILTER (WHERE status IN ('error', 'pending')) AS errors, count(*) AS total
FROM setup"""

PATCH_ROWS = f"""WITH {_SETUP},
ch AS (SELECT table_name, CASE WHEN status = 'error' THEN NULL ELSE status END AS c_status,
              CASE WHEN first_setup THEN hash_api END AS c_api, CASE WHEN first_setup THEN hash_local END AS c_local,
              TRUE AS matched FROM setup),
n AS (SELECT r.*, coalesce(ch.matched, FALSE) AS matched,
             CASE WHEN ch.matched THEN coalesce(ch.c_status, r.setup_status) ELSE r.setup_status END AS n_status,
             CASE WHEN ch.matched THEN coalesce(ch.c_api, r.fingerprint_api) ELSE r.fingerprint_api END AS n_api,
             CASE WHEN ch.matched THEN coalesce(ch.c_local, r.fingerprint_local) ELSE r.fingerprint_local END AS n_local
      FROM table_registry r LEFT JOIN ch USING (table_name))
SELECT table_name, feed, enabled, primary_key, delta, n_api AS fingerprint_api, n_local AS fingerprint_local,
       n_status AS setup_status, ecc_query,
       CASE WHEN matched AND (n_status IS DISTINCT FROM setup_status OR n_api IS DISTINCT FROM fingerprint_api
                              OR n_local IS DISTINCT FROM fingerprint_local)
            THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at
FROM n"""

# --- Audits and plans ---------------------------------------------------------------------------

_FLAT = FLATTEN_STATUS.replace("WITH status_entries", "status_entries", 1)

AUDIT_FEEDS = f"""WITH {_FLAT.split(chr(10) + "SELECT poll_id, endpoint, upper", 1)[0]},
flat AS (SELECT poll_id, endpoint, upper(json_extract_string(e, '$.name')) AS table_name,
                coalesce(json_extract_string(e, '$.status'), 'UNKNOWN') AS status FROM usable
         QUALIFY row_number() OVER (PARTITION BY poll_id, upper(json_extract_string(e, '$.name')) ORDER BY pos DESC) = 1),
reports AS (SELECT poll_id FROM status_reports WHERE http_status = 200 AND json_valid(body)),
tables AS (SELECT table_name, delta, setup_status FROM table_registry WHERE enabled AND feed IN ('primary', 'both')),
pairs AS (SELECT r.poll_id, t.* FROM reports r CROSS JOIN tables t),
j AS (SELECT p.poll_id, p.table_name, 'full' AS mode,
             CASE WHEN f.table_name IS NULL THEN 'absent' WHEN f.status <> 'OK' THEN 'not_ok'
                  WHEN p.setup_status IN ('pending', 'blocked') THEN p.setup_status END AS problem
      FROM pairs p LEFT JOIN flat f ON f.poll_id = p.poll_id AND f.table_name = p.table_name)
SELECT poll_id, table_name, mode, problem, bool_and(problem IS NULL) OVER (PARTITION BY poll_id) AS run_ok FROM j"""

PAGE_REQUEST_PLAN = f"""WITH {_FLAT.split(chr(10) + "SELECT poll_id, endpoint, upper", 1)[0]},
latest AS (SELECT poll_id FROM status_reports WHERE http_status = 200 AND json_valid(body)
           ORDER BY polled_at DESC, poll_id DESC LIMIT 1),
flat AS (SELECT upper(json_extract_string(e, '$.name')) AS table_name,
                coalesce(TRY_CAST(json_extract_string(e, '$.count') AS BIGINT), 0) AS count
         FROM usable WHERE poll_id = (SELECT poll_id FROM latest)
         QUALIFY row_number() OVER (PARTITION BY upper(json_extract_string(e, '$.name')) ORDER BY pos DESC) = 1),
req AS (SELECT table_name, count, unnest(range(0, greatest(count, 1), 99)) AS request_offset FROM flat)
SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY request_offset) - 1 AS INTEGER) AS page_no,
       CAST(request_offset AS BIGINT) AS request_offset, 99 AS page_size,
       CAST(greatest(least(99, count - request_offset), 0) AS BIGINT) AS expected_rows
FROM req"""

RECONCILE_ROW_COUNTS = f"""WITH b AS ({FULL_LOAD_JOURNAL}),
l AS (SELECT 'jrnl_line' AS table_name, count(*) AS n FROM journal_live UNION ALL SELECT 'ccms', count(*) FROM cost_centres
      UNION ALL SELECT 'wbse', count(*) FROM wbs_elements),
r AS (SELECT 'jrnl_line' AS table_name, count(*) AS n FROM b UNION ALL SELECT 'ccms', count(*) FROM cost_centres),
j AS (SELECT table_name, l.n AS left_rows, r.n AS right_rows,
             (l.n IS NULL OR r.n IS NULL OR l.n <> r.n) AS differs FROM l FULL OUTER JOIN r USING (table_name))
SELECT table_name, left_rows, right_rows, differs, bool_and(NOT differs) OVER () AS identical FROM j"""

# --- Releases ---------------------------------------------------------------------------------

COPY_RELEASE = """SELECT 'jrnl_line' AS table_name, 'created' AS status, count(*) AS rows FROM journal_live
UNION ALL SELECT 'ccms', 'synced', count(*) FROM cost_centres
UNION ALL SELECT 'wbse', 'created', count(*) FROM wbs_elements
UNION ALL SELECT 'pcms', 'skipped', CAST(NULL AS BIGINT)"""

SYNC_SUMMARY = f"""SELECT count(*) FILTER (WHERE status = 'synced') AS synced, count(*) FILTER (WHERE status = 'created') AS created,
       count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'skipped') AS skipped,
       CAST(coalesce(sum(rows) FILTER (WHERE status IN ('synced', 'created')), 0) AS BIGINT) AS rows_copied,
       CASE WHEN count(*) FILTER (WHERE status = 'failed') = 0 THEN 'success'
            WHEN count(*) FILTER (WHERE status IN ('synced', 'created')) > 0 THEN 'partial' ELSE 'error' END AS outcome
FROM ({COPY_RELEASE})"""

PUBLISH_RELEASE = f"""SELECT 'ccms' AS table_name, 'R' AS release, count(*) AS rows, 9 AS columns, TRUE AS verified FROM cost_centres
UNION ALL SELECT 'jrnl_line', 'R', count(*), 14, TRUE FROM ({FULL_LOAD_JOURNAL})
UNION ALL SELECT 'wbse', 'R', count(*), 5, TRUE FROM wbs_elements"""

ROLLBACK_RELEASE = """SELECT 'ccms' AS table_name, 'P' AS release, count(*) AS rows, 9 AS columns, TRUE AS verified FROM cost_centres
UNION ALL SELECT 'jrnl_line', 'P', count(*), 14, TRUE FROM journal_live
UNION ALL SELECT 'wbse', 'P', count(*), 5, TRUE FROM wbs_elements"""

_ISO = "(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2})(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?"
NORMALIZE_FINISH_TIMES = f"""WITH f AS (
  SELECT poll_id, {_text('body', '$.finish')} AS finish_raw FROM status_reports
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.finish') IS NOT NULL),
p AS (
  SELECT *, trim(finish_raw) AS t,
         TRY_CAST(regexp_extract(trim(finish_raw), '^{_ISO}$', 1) || ' ' || regexp_extract(trim(finish_raw), '^{_ISO}$', 2) AS TIMESTAMP) AS local,
         regexp_extract(trim(finish_raw), '^{_ISO}$', 4) AS off
  FROM f)
SELECT poll_id, finish_raw,
  CASE WHEN finish_raw IS NULL THEN NULL
       WHEN regexp_full_match(t, '{_ISO}') AND local IS NOT NULL THEN strftime(
         local - to_minutes(CASE WHEN off IN ('', 'Z') THEN 0
                                 ELSE (CASE WHEN off[1] = '-' THEN -1 ELSE 1 END)
                                      * (CAST(off[2:3] AS INTEGER) * 60 + CAST(off[5:6] AS INTEGER)) END),
         '%Y-%m-%dT%H:%M:%S')
       ELSE t END AS finish_norm
FROM p"""

# --- Violations and page checks ---------------------------------------------------------------

def _rule(col: str, rule: str, failed: str, value: str) -> str:
    return (f"SELECT batch_no, CAST(NULL AS BIGINT) AS row_no, belnr, docln, '{col}' AS column_name, '{rule}' AS rule, "
            f"{value} AS value FROM journal_extract WHERE {failed}")


_LENGTHS = [("rclnt", 3, True), ("rbukrs", 4, True), ("belnr", 10, False), ("docln", 6, True), ("racct", 10, False),
            ("rcntr", 10, False), ("ps_posid", 24, False), ("rhcur", 5, True), ("usnam", 12, False)]
ENFORCE_TYPES_JOURNAL = "\nUNION ALL\n".join(
    [_rule(c, "null_key", f"{c} IS NULL", "CAST(NULL AS VARCHAR)") for c in _K.split(", ")]
    + [_rule(c, "length", f"{c} IS NOT NULL AND length({'rtrim(' + c + ')' if char else c}) > {n}", c)
       for c, n, char in _LENGTHS]
    + [_rule("hsl", "numeric", "hsl IS NOT NULL AND NOT (regexp_full_match(trim(hsl), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
             "AND TRY_CAST(trim(hsl) AS DECIMAL(23,2)) IS NOT NULL)", "hsl")]
    + [_rule(c, "date", f"NOT {_DATE_OK.format(c=c)}", c) for c in ("budat", "cpudt")]
)

PAGE_COUNT_CHECK = """WITH p AS (
  SELECT *, json_valid(body) AS is_json FROM page_bodies),
r AS (
  SELECT fetch_id, table_name, page_no, dialect,
         CASE WHEN http_status <> 200 OR body IS NULL OR NOT is_json THEN NULL
              WHEN dialect = 'ordered' THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END
              WHEN json_type(body, '$.data') <> 'OBJECT' OR json_type(body, '$.data') IS NULL THEN NULL
              WHEN json_type(body, '$.data.row') = 'ARRAY' THEN json_array_length(body, '$.data.row')
              WHEN json_type(body, '$.data.row') IS NULL OR json_type(body, '$.data.row') = 'NULL' THEN 0
              ELSE 1 END AS records,
         CASE WHEN dialect = 'offset' AND is_json THEN TRY_CAST(json_extract_string(body, '$.data.count') AS BIGINT) END AS announced
  FROM p)
SELECT fetch_id, first(table_name) AS table_name, count(*) AS pages, CAST(coalesce(sum(records), 0) AS BIGINT) AS rows_received,
       max(announced) AS announced, count(*) FILTER (WHERE records IS NULL) AS error_pages,
       (count(*) FILTER (WHERE records IS NULL) = 0 AND min(page_no) = 0 AND max(page_no) = count(*) - 1
        AND count(DISTINCT page_no) = count(*)
        AND (max(announced) IS NULL OR max(announced) = coalesce(sum(records), 0))) AS complete
FROM r GROUP BY fetch_id"""

QUERIES.update({
    "discover_and_register": DISCOVER_AND_REGISTER,
    "enforce_types_journal": ENFORCE_TYPES_JOURNAL,
    "page_count_check": PAGE_COUNT_CHECK,
    "normalize_finish_times": NORMALIZE_FINISH_TIMES,
    "copy_release": COPY_RELEASE,
    "sync_summary": SYNC_SUMMARY,
    "publish_release": PUBLISH_RELEASE,
    "rollback_release": ROLLBACK_RELEASE,
    "audit_feeds": AUDIT_FEEDS,
    "page_request_plan": PAGE_REQUEST_PLAN,
    "reconcile_row_counts": RECONCILE_ROW_COUNTS,
    "flatten_status": FLATTEN_STATUS,
    "discover_tables": DISCOVER_TABLES,
    "backfill_lineage": BACKFILL_LINEAGE,
    "table_freshness": TABLE_FRESHNESS,
    "run_report": RUN_REPORT,
})
