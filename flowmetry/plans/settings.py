"""Jobs over the stored settings and imported setting records.

Merges write a new version of the settings table below the run's scratch
folder (``settings/v1`` is the stored table, ``settings/v2`` the result), so
the version being read is never overwritten and a failed merge leaves the
previous version whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.functions.payloads import backfill_key
from flowmetry.operators import settings as ST
from flowmetry.session import scratch_dir
from flowmetry.sources.tables import read_table

IMPORT_ENV = "prod"
PLACEHOLDER_NAMES = {"BUCKET_SUFFIX": "prod-eu"}


def _imports(spark, tables_dir):
    return read_table(spark, tables_dir, "config_imports")


def _stored(spark, tables_dir):
    return read_table(spark, tables_dir, "config_entries")


class SettingsTable:
    """A versioned settings table: each change set is written as the next version folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.version = 0

    def publish(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/v{self.version + 1}"
        df.write.mode("errorifexists").parquet(path)
        self.version += 1
        return df.sparkSession.read.parquet(path)

    def current(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/v{self.version}")


def effective_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective value of each imported variable in dev, qa and prod."""
    return ST.effective_variables(_imports(spark, tables_dir))


_VAR_LAYERS = """
v AS (SELECT * FROM config_imports WHERE kind = 'variable' AND op = 'upsert' AND trim(entry_key) <> ''),
e AS (SELECT unnest(['dev', 'qa', 'prod']) AS environment),
x AS (SELECT e.environment, v.*, CASE WHEN v.layer IS NULL THEN 3 WHEN v.layer = e.environment THEN 2 ELSE 1 END AS prio
      FROM v JOIN e ON v.layer IS NULL OR v.layer = 'common' OR v.layer = e.environment),
r AS (SELECT *, row_number() OVER (PARTITION BY environment, entry_key
                                   ORDER BY prio DESC, imported_at DESC, import_id DESC) AS rn FROM x)"""

EFFECTIVE_VARIABLES_SQL = f"""WITH {_VAR_LAYERS}
SELECT environment, entry_key, value, coalesce(layer, 'top') AS layer FROM r WHERE rn = 1
"""


def import_variables(spark: SparkSession, tables_dir: str, env: str = IMPORT_ENV, skip_existing: bool = False,
                     force: bool = True, dry_run: bool = False, output_root: str | None = None) -> DataFrame:
    """Merge imported variables for one environment; returns the action per key.

    The counts of inserted, updated, skipped and rejected keys are kept in ``reports/variables`` beside the settings.
    """
    imports, stored = _imports(spark, tables_dir), _stored(spark, tables_dir)
    actions = ST.import_variables(imports, stored, env, skip_existing, force)
    if not dry_run:
        root = output_root or scratch_dir(spark, "settings")
        table = SettingsTable(f"{root}/settings")
        base = table.publish(stored)
        changed = actions.where(F.col("action").isin("insert", "update"))
        upserts = changed.select("entry_key", F.lit("variable").alias("kind"), "value",
                                 F.current_timestamp().alias("updated_at"))
        kept = base.join(upserts.select("kind", "entry_key"), ["kind", "entry_key"], "left_anti")
        import_report(actions, imports).write.mode("append").parquet(f"{root}/reports/variables")
        table.publish(kept.unionByName(upserts, allowMissingColumns=True).select(*ST.SETTINGS_COLUMNS))
    return actions


def import_report(actions: DataFrame, imports: DataFrame) -> DataFrame:
    """Counts of inserted, updated, skipped and rejected keys."""
    counts = actions.groupBy("action").count()
    rejected = ST.rejected_variable_keys(imports).select(F.lit("rejected").alias("action")).groupBy("action").count()
    return counts.unionByName(rejected)


IMPORT_VARIABLES_SQL = f"""WITH {_VAR_LAYERS},
w AS (SELECT entry_key, value FROM r WHERE rn = 1 AND environment = '{IMPORT_ENV}')
SELECT w.entry_key, w.value,
       CASE WHEN NOT EXISTS (SELECT 1 FROM config_entries c WHERE c.kind = 'variable' AND c.entry_key = w.entry_key)
            THEN 'insert' ELSE 'update' END AS action
FROM w
"""


def validate_connections(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid flag and every rejection reason of each imported connection; rejects go to quarantine."""
    checked = ST.validate_connections(_imports(spark, tables_dir))
    path = quarantine_path or f"{scratch_dir(spark, 'quarantine')}/connections"
    checked.where(~F.col("valid")).write.mode("append").parquet(path)
    return checked


VALIDATE_CONNECTIONS_SQL = """
SELECT import_id, entry_key, len(reasons) = 0 AS valid, reasons FROM (
  SELECT import_id, entry_key, list_filter([
      CASE WHEN trim(entry_key) = '' THEN 'missing key' END,
      CASE WHEN NOT regexp_full_match(trim(entry_key), '[A-Za-z0-9_.-]+') THEN 'bad key' END,
      CASE WHEN conn_type IS NULL THEN 'missing conn_type' END,
      CASE WHEN conn_type IN ('postgres', 'mysql', 'http', 'ssh', 'ftp') AND host IS NULL THEN 'missing host' END,
      CASE WHEN extra IS NOT NULL AND coalesce(json_type(try_cast(extra AS JSON)), '') <> 'OBJECT' THEN 'bad extra' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM config_imports WHERE kind = 'connection')
"""


def remap_conn_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy connection types replaced through the mapping."""
    rows = _imports(spark, tables_dir).where(F.col("kind") == "connection")
    return rows.select("import_id", "conn_type", ST.remap_conn_type(F.col("conn_type")).alias("new_conn_type"))


REMAP_CONN_TYPES_SQL = """
SELECT import_id, conn_type,
       CASE WHEN conn_type IN ('google_cloud_storage', 'bigquery') THEN 'google_cloud_platform' ELSE conn_type END
       AS new_conn_type
FROM config_imports WHERE kind = 'connection'
"""


def backfill_extra_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connection extras with project copied to project_id where that key is absent."""
    rows = _imports(spark, tables_dir).where((F.col("kind") == "connection") & F.col("extra").isNotNull())
    b = backfill_key(F.col("extra"))
    return rows.select("import_id", b.getField("out").alias("extra_out"), b.getField("changed").alias("changed"))


def placeholder_refs(spark: SparkSession, tables_dir: str, env: str = IMPORT_ENV,
                     names: dict[str, str] | None = None) -> DataFrame:
    """Values and hosts with environment placeholders filled, and the secret references they hold."""
    names = PLACEHOLDER_NAMES if names is None else names
    rows = _imports(spark, tables_dir)
    return rows.select("import_id", ST.fill_placeholders(F.col("value"), env, names).alias("value"),
                       ST.fill_placeholders(F.col("host"), env, names).alias("host"),
                       ST.secret_refs(F.col("value"), F.col("password")).alias("secret_refs"))


def _fill_sql(col: str) -> str:
    out = f"replace(replace({col}, '${{ENV}}', '{IMPORT_ENV}'), '{{ENV}}', '{IMPORT_ENV}')"
    for name, value in PLACEHOLDER_NAMES.items():
        out = f"replace({out}, '${{{name}}}', '{value}')"
    return out


PLACEHOLDER_REFS_SQL = f"""
SELECT import_id, {_fill_sql('value')} AS value, {_fill_sql('host')} AS host,
       list_concat(coalesce(regexp_extract_all(value, '{ST.SECRET_REF}'), []),
                   coalesce(regexp_extract_all(password, '{ST.SECRET_REF}'), [])) AS secret_refs
FROM config_imports
"""


def import_connections(spark: SparkSession, tables_dir: str, env: str = IMPORT_ENV, skip_existing: bool = False,
                       force: bool = False, dry_run: bool = False, output_root: str | None = None) -> DataFrame:
    """Validate, resolve for one environment, remap and merge imported connections."""
    imports, stored = _imports(spark, tables_dir), _stored(spark, tables_dir)
    valid, rejected = ST.import_connections(imports, stored, env, skip_existing, force)
    root = output_root or scratch_dir(spark, "settings")
    rejected.write.mode("append").parquet(f"{root}/quarantine/connections")
    if not dry_run:
        table = SettingsTable(f"{root}/settings")
        base = table.publish(stored)
        changed = valid.where(F.col("action").isin("insert", "update"))
        upserts = changed.select("entry_key", F.lit("connection").alias("kind"), *ST.CONNECTION_FIELDS,
                                 F.current_timestamp().alias("updated_at"))
        kept = base.join(upserts.select("kind", "entry_key"), ["kind", "entry_key"], "left_anti")
        table.publish(kept.unionByName(upserts, allowMissingColumns=True).select(*ST.SETTINGS_COLUMNS))
    return valid


def config_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-level differences between stored settings and their latest top-level imports."""
    return ST.drift(_stored(spark, tables_dir), _imports(spark, tables_dir))


CONFIG_DRIFT_SQL = """
WITH i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_key ORDER BY imported_at DESC, import_id DESC) AS rn
                          FROM config_imports WHERE layer IS NULL AND op = 'upsert') WHERE rn = 1),
j AS (SELECT coalesce(s.entry_key, i.entry_key) AS entry_key,
             CASE WHEN s.entry_key IS NULL THEN 'imported_only' WHEN i.entry_key IS NULL THEN 'stored_only' ELSE 'both' END AS side,
             [{'f': 'value', 's': s.value, 'i': i.value}, {'f': 'conn_type', 's': s.conn_type, 'i': i.conn_type},
              {'f': 'host', 's': s.host, 'i': i.host}, {'f': 'port', 's': CAST(s.port AS VARCHAR), 'i': CAST(i.port AS VARCHAR)},
              {'f': 'login', 's': s.login, 'i': i.login}, {'f': 'schema_name', 's': s.schema_name, 'i': i.schema_name},
              {'f': 'extra', 's': s.extra, 'i': i.extra}] AS fields
      FROM config_entries s FULL OUTER JOIN i ON s.entry_key = i.entry_key),
u AS (SELECT entry_key, side, unnest(fields) AS d FROM j WHERE side = 'both')
SELECT entry_key, d.f AS field, d.s AS stored, d.i AS imported, side FROM u WHERE d.s IS DISTINCT FROM d.i
UNION ALL
SELECT entry_key, '*', NULL, NULL, side FROM j WHERE side <> 'both'
"""


def apply_config_changes(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Apply top-level upserts and deletes; the new settings version is published after it is computed."""
    stored = _stored(spark, tables_dir)
    table = SettingsTable(f"{output_root or scratch_dir(spark, 'settings')}/settings")
    base = table.publish(stored)
    return table.publish(ST.apply_changes(base, _imports(spark, tables_dir)))


APPLY_CONFIG_CHANGES_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_key ORDER BY imported_at DESC, import_id DESC) AS rn
                          FROM config_imports WHERE layer IS NULL AND trim(entry_key) <> '') WHERE rn = 1)
SELECT coalesce(s.entry_key, c.entry_key) AS entry_key,
       CASE WHEN c.op = 'upsert' THEN c.kind ELSE s.kind END AS kind,
       CASE WHEN c.op = 'upsert' THEN c.value ELSE s.value END AS value,
       CASE WHEN c.op = 'upsert' THEN c.conn_type ELSE s.conn_type END AS conn_type,
       CASE WHEN c.op = 'upsert' THEN c.host ELSE s.host END AS host,
       CASE WHEN c.op = 'upsert' THEN c.port ELSE s.port END AS port,
       CASE WHEN c.op = 'upsert' THEN c.login ELSE s.login END AS login,
       CASE WHEN c.op = 'upsert' THEN c.schema_name ELSE s.schema_name END AS schema_name,
       CASE WHEN c.op = 'upsert' THEN c.extra ELSE s.extra END AS extra,
       CASE WHEN c.op = 'upsert' THEN c.imported_at ELSE s.updated_at END AS updated_at
FROM config_entries s FULL OUTER JOIN c ON s.entry_key = c.entry_key
WHERE c.op IS DISTINCT FROM 'delete'
"""
