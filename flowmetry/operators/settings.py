"""Stored settings (variables and connections) and the records imported into them.

Imports are layered: a ``common`` layer, one layer per environment and the
top level (null layer).  Within a layer the latest ``imported_at`` wins, then
the larger ``import_id``.  Every resolution is one aggregation with
``max_by`` over a priority struct, so no key's rows are sorted or collected.
Merges compute an ``action`` per key with a join and are written as a new
version of the settings table, never over the version being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVIRONMENTS = ["dev", "qa", "prod"]
KEY_PATTERN = r"^[A-Za-z0-9_.-]+$"
CONNECTION_FIELDS = ["conn_type", "host", "port", "login", "schema_name", "extra"]
SETTINGS_COLUMNS = ["entry_key", "kind", "value", "conn_type", "host", "port", "login", "schema_name", "extra",
                    "updated_at"]

# Legacy connection types and their replacements; the listed current types map to themselves.
CONN_TYPE_MAP = {
    "google_cloud_storage": "google_cloud_platform",
    "bigquery": "google_cloud_platform",
    "google_cloud_platform": "google_cloud_platform",
    "postgres": "postgres",
    "mysql": "mysql",
    "http": "http",
    "ssh": "ssh",
}
# Connection types that need a host.
HOST_REQUIRED = ["postgres", "mysql", "http", "ssh", "ftp"]

# A secret reference such as {SECRET:name:version}.
SECRET_REF = r"\{[A-Za-z_]+:[^{}:]+:[^{}:]+\}"


def key_present() -> Column:
    return F.trim(F.col("entry_key")) != ""


def latest(df: DataFrame, keys: list[str], fields: list[str], name: str = "w") -> DataFrame:
    """Per key, the fields of the row with the latest imported_at, then the larger import_id."""
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*fields), F.struct("imported_at", "import_id")).alias(name)))


def layer_priority(env_layer: Column) -> Column:
    """common < environment < top level (null layer)."""
    return (F.when(F.col("layer").isNull(), 3).when(F.col("layer") == env_layer, 2)
            .when(F.col("layer") == "common", 1))


def effective_variables(imports: DataFrame, environments: list[str] | None = None) -> DataFrame:
    """Effective value and winning layer per (environment, key) of upserted variables."""
    envs = environments or ENVIRONMENTS
    rows = imports.where((F.col("kind") == "variable") & (F.col("op") == "upsert") & key_present())
    shared = F.col("layer").isNull() | (F.col("layer") == "common")
    spread = rows.withColumn("environment", F.explode(
        F.when(shared, F.array(*[F.lit(e) for e in envs])).otherwise(F.array(F.col("layer")))))
    spread = spread.where(F.col("environment").isin(envs))
    ranked = spread.withColumn("prio", layer_priority(F.col("environment")))
    best = (ranked.groupBy("environment", "entry_key")
            .agg(F.max_by(F.struct("value", "layer"), F.struct("prio", "imported_at", "import_id")).alias("w")))
    return best.select("environment", "entry_key", F.col("w.value").alias("value"),
                       F.coalesce(F.col("w.layer"), F.lit("top")).alias("layer"))


def merge_actions(candidates: DataFrame, stored: DataFrame, kind: str, skip_existing: bool,
                  force: bool) -> DataFrame:
    """'insert' for keys not stored as ``kind``; existing keys 'skip' unless forced (skip_existing wins)."""
    existing = stored.where(F.col("kind") == kind).select("entry_key").distinct().withColumn("__exists", F.lit(True))
    joined = candidates.join(existing, "entry_key", "left")
    exists = F.coalesce(F.col("__exists"), F.lit(False))
    action = (F.when(~exists, "insert").when(F.lit(skip_existing) | ~F.lit(force), "skip").otherwise("update"))
    return joined.withColumn("action", action).drop("__exists")


def import_variables(imports: DataFrame, stored: DataFrame, env: str, skip_existing: bool,
                     force: bool) -> DataFrame:
    """Per valid key: effective value for ``env`` and the merge action."""
    eff = effective_variables(imports, [env]).select("entry_key", "value")
    return merge_actions(eff, stored, "variable", skip_existing, force).select("entry_key", "value", "action")


def rejected_variable_keys(imports: DataFrame) -> DataFrame:
    return imports.where((F.col("kind") == "variable") & (F.col("op") == "upsert") & ~key_present())


def remap_conn_type(conn_type: Column, mapping: dict[str, str] | None = None) -> Column:
    """Replace mapped connection types; unmapped values (and null) stay."""
    m = mapping or CONN_TYPE_MAP
    expr = F.create_map(*[x for k, v in m.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(expr, conn_type), conn_type)


def validation_reasons(df: DataFrame) -> Column:
    """Rejection reasons of a connection record, in a fixed order (empty when valid)."""
    k = F.trim(F.col("entry_key"))
    extra_ok = F.try_variant_get(F.try_parse_json(F.col("extra")), "$", "map<string,variant>").isNotNull()
    checks = [
        (F.coalesce(k == "", F.lit(True)), "missing key"),
        (~F.coalesce(k.rlike(KEY_PATTERN), F.lit(False)), "bad key"),
        (F.col("conn_type").isNull(), "missing conn_type"),
        (F.col("conn_type").isin(HOST_REQUIRED) & F.col("host").isNull(), "missing host"),
        (F.col("extra").isNotNull() & ~extra_ok, "bad extra"),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(reason)) for c, reason in checks]), lambda x: x.isNotNull())


def validate_connections(imports: DataFrame) -> DataFrame:
    rows = imports.where(F.col("kind") == "connection")
    reasons = validation_reasons(rows)
    return rows.select("import_id", "entry_key", (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


def resolve_connections(imports: DataFrame, env: str) -> DataFrame:
    """Per key: the top-level record overlaid with the non-null fields of the ``env`` record."""
    allowed = F.col("allowed_envs").isNull() | F.array_contains(F.col("allowed_envs"), env)
    rows = imports.where((F.col("kind") == "connection") & (F.col("op") == "upsert") & allowed)
    top = latest(rows.where(F.col("layer").isNull()), ["entry_key"], CONNECTION_FIELDS, "t")
    envr = latest(rows.where(F.col("layer") == env), ["entry_key"], CONNECTION_FIELDS, "e")
    both = top.join(envr, "entry_key", "full_outer")
    return both.select("entry_key", *[F.coalesce(F.col(f"e.{f}"), F.col(f"t.{f}")).alias(f) for f in CONNECTION_FIELDS])


def import_connections(imports: DataFrame, stored: DataFrame, env: str, skip_existing: bool,
                       force: bool) -> tuple[DataFrame, DataFrame]:
    """(valid records with remapped type, backfilled extra and action; rejected records with reasons)."""
    from flowmetry.functions.payloads import backfill_key

    resolved = resolve_connections(imports, env)
    reasons = F.filter(F.array(
        F.when(~F.coalesce(F.trim("entry_key").rlike(KEY_PATTERN), F.lit(False)), F.lit("bad key")),
        F.when(F.col("conn_type").isNull(), F.lit("missing conn_type"))), lambda x: x.isNotNull())
    checked = resolved.withColumn("reasons", reasons)
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    rejected = checked.where(F.size("reasons") > 0)
    remapped = valid.withColumn("conn_type", remap_conn_type(F.col("conn_type")))
    filled = remapped.withColumn("extra", F.when(F.col("conn_type") == "google_cloud_platform",
                                                 backfill_key(F.col("extra")).getField("out")).otherwise(F.col("extra")))
    out = merge_actions(filled, stored, "connection", skip_existing, force)
    return out.select("entry_key", *CONNECTION_FIELDS, "action"), rejected


def fill_placeholders(text: Column, env: str, names: dict[str, str] | None = None) -> Column:
    """'${ENV}' and '{ENV}' become env; '${NAME}' becomes its mapped value; others stay."""
    out = F.replace(F.replace(text, F.lit("${ENV}"), F.lit(env)), F.lit("{ENV}"), F.lit(env))
    for name, value in (names or {}).items():
        out = F.replace(out, F.lit("${" + name + "}"), F.lit(value))
    return out


def secret_refs(*cols: Column) -> Column:
    """Secret references found in the given columns, in order of appearance."""
    found = [F.coalesce(F.regexp_extract_all(c, F.lit(SECRET_REF), 0), F.array().cast("array<string>")) for c in cols]
    return F.concat(*found)


def drift(stored: DataFrame, imports: DataFrame) -> DataFrame:
    """Field-by-field differences between stored settings and their latest top-level upserts."""
    fields = ["value", *CONNECTION_FIELDS]
    imp = latest(imports.where(F.col("layer").isNull() & (F.col("op") == "upsert")), ["entry_key"], fields, "i")
    st = stored.select("entry_key", F.struct(*fields).alias("s"))
    both = st.join(imp, "entry_key", "full_outer")
    diffs = F.array(*[
        F.when(~F.col(f"s.{f}").eqNullSafe(F.col(f"i.{f}")),
               F.struct(F.lit(f).alias("field"), F.col(f"s.{f}").cast("string").alias("stored"),
                        F.col(f"i.{f}").cast("string").alias("imported")))
        for f in fields])
    one_side = F.array(F.struct(F.lit("*").alias("field"), F.lit(None).cast("string").alias("stored"),
                                F.lit(None).cast("string").alias("imported")))
    side = (F.when(F.col("s").isNull(), "imported_only").when(F.col("i").isNull(), "stored_only").otherwise("both"))
    rows = both.select("entry_key", side.alias("side"),
                       F.explode(F.when(side == "both", F.filter(diffs, lambda x: x.isNotNull())).otherwise(one_side))
                       .alias("d"))
    return rows.select("entry_key", "d.field", "d.stored", "d.imported", "side")


def apply_changes(stored: DataFrame, imports: DataFrame) -> DataFrame:
    """New contents of the settings table after the latest top-level upsert or delete per key."""
    fields = ["op", "kind", "value", *CONNECTION_FIELDS, "imported_at"]
    changes = latest(imports.where(F.col("layer").isNull() & key_present()), ["entry_key"], fields, "c")
    merged = stored.join(changes, "entry_key", "full_outer")
    upsert = F.col("c.op") == "upsert"
    deleted = F.coalesce(F.col("c.op") == "delete", F.lit(False))
    cols = [F.when(upsert, F.col(f"c.{f}")).otherwise(F.col(f)).alias(f)
            for f in ["kind", "value", *CONNECTION_FIELDS]]
    updated = F.when(upsert, F.col("c.imported_at")).otherwise(F.col("updated_at")).alias("updated_at")
    return merged.where(~deleted).select("entry_key", *cols, updated)
