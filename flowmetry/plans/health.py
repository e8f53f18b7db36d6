"""Availability of the environments, web servers and databases, from their health samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.operators import alerting as A
from flowmetry.operators import series as S
from flowmetry.plans.metrics import CLEAN_SAMPLES_SQL, breaches_sql
from flowmetry.sources.tables import read_table

DOWN_RULES = [A.Rule("WebServerDown", "webserver_health", "<", 1.0, 180, "critical"),
              A.Rule("DatabaseConnectionIssues", "database_health", "<", 1.0, 120, "critical")]
#: Health gauges by the component that they watch.
HEALTH_METRICS = {"environment": "environment_healthy", "webserver": "webserver_health", "database": "database_health"}
UPTIME_DAYS = 30
GREEN_FROM, YELLOW_FROM = 99.9, 99.0

CLEAN_HEALTH_SQL = CLEAN_SAMPLES_SQL.replace("metric_samples", "health_samples")


def component_down_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages of web server and database that last long enough to alert, with the moment at which they began."""
    return A.rule_episodes(read_table(spark, tables_dir, "health_samples"), DOWN_RULES).select(
        "rule", "series_key", "environment", "severity", F.col("run_start").alias("down_since"), "since", "until")


COMPONENT_DOWN_ALERTS_SQL = f"WITH {CLEAN_HEALTH_SQL}, {', '.join(breaches_sql(r, f'b{i}') for i, r in enumerate(DOWN_RULES))}\n" + " UNION ALL ".join(
    f"""SELECT '{r.name}' AS rule, series_key, any_value(labels['environment']) AS environment, 'critical' AS severity, run_start AS down_since,
       min(ts) FILTER (WHERE state = 'firing') AS since, max(ts) AS until
FROM b{i} WHERE state <> 'ok' GROUP BY series_key, run_start HAVING count(*) FILTER (WHERE state = 'firing') > 0
""" for i, r in enumerate(DOWN_RULES))


def component_uptime(spark: SparkSession, tables_dir: str, days: int = UPTIME_DAYS) -> DataFrame:
    """Uptime over the last ``days`` days of every component, for each day on which it has samples.

    Samples are summed per series and day first; each such sum then counts for the days whose window holds it.
    """
    component = F.create_map(*(F.lit(x) for pair in HEALTH_METRICS.items() for x in reversed(pair)))
    environments = S.pick(read_table(spark, tables_dir, "metric_samples"), HEALTH_METRICS["environment"])
    components = S.pick(read_table(spark, tables_dir, "health_samples"), [HEALTH_METRICS["webserver"], HEALTH_METRICS["database"]])
    daily = (S.clean(environments.unionByName(components))
             .groupBy("series_key", S.CHUNK)
             .agg(F.first(S.label("environment")).alias("environment"), F.first(component[F.col("metric")]).alias("component"),
                  F.to_date(F.min("ts")).alias("sampled"), F.sum("value").alias("total"), F.count("*").alias("n")))
    windows = daily.withColumn("day", F.explode(F.sequence("sampled", F.date_add("sampled", days - 1))))
    per_series = (windows.groupBy("series_key", "day", "environment", "component")
                  .agg((F.sum("total") / F.sum("n")).alias("up"), F.max(F.col("sampled") == F.col("day")).alias("current")))
    uptime = (per_series.groupBy("day", "environment", "component")
              .agg((F.avg("up") * 100).alias("uptime_pct"), F.count("*").alias("series"), F.max("current").alias("current")))
    rounded = F.round("uptime_pct", 6)
    band = F.when(rounded >= GREEN_FROM, "GREEN").when(rounded >= YELLOW_FROM, "YELLOW").otherwise("RED")
    return uptime.where("current").select("day", "environment", "component", "uptime_pct", "series", band.alias("band"))


_HEALTH_SAMPLES = """(SELECT metric, labels, ts, value FROM metric_samples WHERE metric = 'environment_healthy'
  UNION ALL SELECT metric, labels, ts, value FROM health_samples WHERE metric IN ('webserver_health', 'database_health'))"""

COMPONENT_UPTIME_SQL = f"""WITH {CLEAN_SAMPLES_SQL.replace("metric_samples", _HEALTH_SAMPLES)},
k AS (SELECT series_key, labels['environment'] AS environment, replace(replace(metric, '_healthy', ''), '_health', '') AS component,
             CAST(ts AS DATE) AS d, value FROM c),
days AS (SELECT DISTINCT d AS day, environment, component FROM k),
m AS (SELECT day, days.environment, days.component, series_key, avg(value) AS up
      FROM days JOIN k ON k.environment IS NOT DISTINCT FROM days.environment AND k.component = days.component AND k.d BETWEEN day - 29 AND day
      GROUP BY ALL),
u AS (SELECT day, environment, component, 100 * avg(up) AS uptime_pct, count(*) AS series FROM m GROUP BY ALL)
SELECT *, CASE WHEN round(uptime_pct, 6) >= 99.9 THEN 'GREEN' WHEN round(uptime_pct, 6) >= 99 THEN 'YELLOW' ELSE 'RED' END AS band FROM u
"""
