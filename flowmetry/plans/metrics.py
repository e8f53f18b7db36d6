"""Jobs over the metric samples: selection, alignment, reduction, counters, ranges,
utilisation, sustained-breach alerts, routing, throttling, incidents and policies.

Each ``*_SQL`` constant states the job's result over the raw ``metric_samples``
view; the tests run it in DuckDB as an independent check.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetry.operators import alerting as A
from flowmetry.operators import series as S
from flowmetry.operators.ordered import time_chunk
from flowmetry.sources.tables import read_table

# Defaults of the parameterised jobs.
SELECT_METRIC = "task_duration_seconds"
SELECT_REGEX = {"task_id": "extract|transform|load_warehouse"}
SELECT_COPY = ("dag_id", "pipeline")
ALIGN_PERIOD, ALIGN_AGGREGATOR = 300, "p95"
REDUCE_METRIC, REDUCE_PERIOD, REDUCE_BY = "task_duration_seconds", 300, ["dag_id"]
COUNTER_PERIOD = 300
TRAILING_RANGE = 300
TOP_METRIC, TOP_K = "task_duration_seconds", 5
UTILISATION_METRICS = ["cpu_utilization", "memory_utilization", "disk_utilization"]
POLICY_PERIOD = 3600
POLICY_CONDITIONS = [A.TASK_DURATION_WARNING, replace(A.QUEUE_TIME_WARNING, trigger_count=2),
                     A.SCHEDULE_DELAY_WARNING]


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


# --- SQL building blocks (DuckDB) -------------------------------------------------------------

CLEAN_SAMPLES_SQL = """
s AS (
  SELECT metric || '{' || array_to_string(list_transform(list_sort(map_entries(labels)),
           lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS series_key, metric, labels, ts, value,
         ends_with(metric, '_total') OR CAST(value AS VARCHAR) NOT LIKE '%nan' AS usable
  FROM metric_samples),
c AS (SELECT series_key, any_value(metric) AS metric, any_value(labels) AS labels, ts,
             max(value) FILTER (WHERE usable) AS value
      FROM s GROUP BY series_key, ts HAVING count(*) FILTER (WHERE usable) > 0)"""
# NaN is recognised by its text form and filtered inside the aggregate: DuckDB derives
# isnan() = false from Parquet column statistics that do not record NaN.


def _bucket_sql(period: int, col: str = "ts") -> str:
    return f"make_timestamp(CAST(floor(epoch_us({col}) / {period}e6) AS BIGINT) * {period * 1_000_000})"


def _rule_filter_sql(rule: A.Rule) -> str:
    cond = [f"metric = '{rule.metric}'"]
    cond += [f"coalesce(labels['{k}'], '') = '{v}'" for k, v in rule.equal.items()]
    cond += [f"regexp_full_match(coalesce(labels['{k}'], ''), '{p}')" for k, p in rule.regex.items()]
    return " AND ".join(cond)


def breaches_sql(rule: A.Rule, name: str = "b") -> str:
    """CTEs ending in ``name``: one row per sample with state and run_start, by brute-force windows."""
    cmp = f"value {rule.comparison} {rule.threshold}"
    return f"""
{name}_p AS (SELECT series_key, labels, ts, value, {cmp} AS br,
             lag(ts) OVER w AS pts, lag({cmp}) OVER w AS pbr
      FROM c WHERE {_rule_filter_sql(rule)} WINDOW w AS (PARTITION BY series_key ORDER BY ts)),
{name}_st AS (SELECT series_key, min(epoch_us(ts) - epoch_us(pts)) AS step FROM {name}_p GROUP BY series_key),
{name}_m AS (SELECT p.*, CASE WHEN br AND (pts IS NULL OR NOT pbr OR epoch_us(ts) - epoch_us(pts) > step)
                         THEN ts END AS start_ts
      FROM {name}_p p JOIN {name}_st USING (series_key)),
{name}_r AS (SELECT *, CASE WHEN br THEN max(start_ts) OVER (PARTITION BY series_key ORDER BY ts
                     ROWS UNBOUNDED PRECEDING) END AS run_start FROM {name}_m),
{name} AS (SELECT series_key, labels, ts, value,
       CASE WHEN NOT br THEN 'ok' WHEN epoch_us(ts) - epoch_us(run_start) >= {rule.hold_seconds * 1_000_000}
            THEN 'firing' ELSE 'pending' END AS state, run_start FROM {name}_r)"""


def episodes_sql(rule: A.Rule, name: str) -> str:
    return breaches_sql(rule, f"{name}_b") + f""",
{name} AS (SELECT series_key, 'firing' AS state, min(ts) AS since, '{rule.severity}' AS severity,
                  max(ts) AS until, any_value(labels['environment']) AS environment, '{rule.name}' AS rule
           FROM {name}_b WHERE state = 'firing' GROUP BY series_key, run_start)"""


# --- jobs ---------------------------------------------------------------------------------------

def select_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task-duration samples of the extract, transform and warehouse-load tasks, with dag_id copied to pipeline."""
    picked = S.pick(_samples(spark, tables_dir), SELECT_METRIC, regex=SELECT_REGEX)
    return S.select_series(S.clean(picked), SELECT_COPY)


SELECT_SERIES_SQL = f"""WITH {CLEAN_SAMPLES_SQL}
SELECT series_key, ts, value, labels['dag_id'] AS pipeline FROM c
WHERE metric = 'task_duration_seconds'
  AND regexp_full_match(coalesce(labels['task_id'], ''), 'extract|transform|load_warehouse')
"""


def align_series(spark: SparkSession, tables_dir: str, period_seconds: int = ALIGN_PERIOD,
                 aligner: str = ALIGN_AGGREGATOR) -> DataFrame:
    """Every series reduced to one point per 5-minute bucket (exact p95 by default)."""
    aligned = S.align(S.clean(_samples(spark, tables_dir)), period_seconds, aligner)
    return aligned.select("series_key", "metric", "bucket_start", "value", "samples")


ALIGN_SERIES_SQL = f"""WITH {CLEAN_SAMPLES_SQL}
SELECT series_key, any_value(metric) AS metric, {_bucket_sql(ALIGN_PERIOD)} AS bucket_start,
       quantile_cont(value, 0.95) AS value, count(*) AS samples
FROM c GROUP BY series_key, bucket_start
"""


def reduce_series(spark: SparkSession, tables_dir: str, metric: str = REDUCE_METRIC,
                  period_seconds: int = REDUCE_PERIOD, aligner: str = "mean", reducer: str = "sum",
                  by: list[str] | None = None) -> DataFrame:
    """Task durations aligned per 5 minutes by mean, then summed per pipeline."""
    cleaned = S.clean(S.pick(_samples(spark, tables_dir), metric))
    return S.reduce(S.align(cleaned, period_seconds, aligner), reducer, REDUCE_BY if by is None else by)


REDUCE_SERIES_SQL = f"""WITH {CLEAN_SAMPLES_SQL},
a AS (SELECT series_key, any_value(labels) AS labels, {_bucket_sql(REDUCE_PERIOD)} AS bucket_start, avg(value) AS v
      FROM c WHERE metric = 'task_duration_seconds' GROUP BY series_key, bucket_start)
SELECT bucket_start, labels['dag_id'] AS group_value, sum(v) AS value, count(*) AS series FROM a GROUP BY ALL
"""


def counter_increase(spark: SparkSession, tables_dir: str, period_seconds: int = COUNTER_PERIOD) -> DataFrame:
    """Reset-safe increase and rate of every counter per 5-minute bucket."""
    samples = _samples(spark, tables_dir).where(S.is_counter())
    return S.counter_increase(S.clean(samples), period_seconds)


COUNTER_INCREASE_SQL = f"""WITH {CLEAN_SAMPLES_SQL},
p AS (SELECT series_key, ts, value, lag(value) OVER (PARTITION BY series_key ORDER BY ts) AS pv
      FROM c WHERE ends_with(metric, '_total')),
q AS (SELECT *, CASE WHEN value < pv THEN value ELSE value - pv END AS contrib FROM p WHERE pv IS NOT NULL)
SELECT series_key, {_bucket_sql(COUNTER_PERIOD)} AS bucket_start, sum(contrib) AS increase,
       sum(contrib) / {float(COUNTER_PERIOD)} AS rate
FROM q GROUP BY ALL
"""


def trailing_rate(spark: SparkSession, tables_dir: str, range_seconds: int = TRAILING_RANGE) -> DataFrame:
    """Per sample, trailing 5-minute increase and rate (counters) and mean (all series)."""
    samples = _samples(spark, tables_dir)
    # Each sample enters and leaves the sums.
    return S.trailing(S.clean(samples), range_seconds, tasks=3 * S.tasks_for(samples))


TRAILING_RATE_SQL = f"""WITH {CLEAN_SAMPLES_SQL},
p AS (SELECT series_key, metric, ts, value, lag(ts) OVER w AS pts,
             CASE WHEN lag(value) OVER w IS NULL THEN NULL WHEN value < lag(value) OVER w THEN value
                  ELSE value - lag(value) OVER w END AS contrib
      FROM c WINDOW w AS (PARTITION BY series_key ORDER BY ts))
SELECT a.series_key, a.ts,
       CASE WHEN ends_with(any_value(a.metric), '_total') THEN
            coalesce(sum(b.contrib) FILTER (WHERE b.pts > a.ts - INTERVAL {TRAILING_RANGE} SECOND), 0) END AS increase,
       CASE WHEN ends_with(any_value(a.metric), '_total') THEN
            coalesce(sum(b.contrib) FILTER (WHERE b.pts > a.ts - INTERVAL {TRAILING_RANGE} SECOND), 0)
            / {float(TRAILING_RANGE)} END AS rate,
       avg(b.value) AS avg
FROM p a JOIN p b ON a.series_key = b.series_key AND b.ts > a.ts - INTERVAL {TRAILING_RANGE} SECOND AND b.ts <= a.ts
GROUP BY a.series_key, a.ts
"""


def top_series(spark: SparkSession, tables_dir: str, metric: str = TOP_METRIC, k: int = TOP_K) -> DataFrame:
    """All samples of the five task-duration series with the highest maximum."""
    return S.top_series(S.clean(S.pick(_samples(spark, tables_dir), metric)), k)


TOP_SERIES_SQL = f"""WITH {CLEAN_SAMPLES_SQL},
t AS (SELECT series_key, CAST(row_number() OVER (ORDER BY max(value) DESC, series_key) AS INTEGER) AS rank
      FROM c WHERE metric = '{TOP_METRIC}' GROUP BY series_key QUALIFY rank <= {TOP_K})
SELECT c.series_key, ts, value, rank FROM c JOIN t USING (series_key)
"""


def worker_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean CPU, memory and disk utilisation per environment and component."""
    return S.utilisation(S.clean(S.pick(_samples(spark, tables_dir), UTILISATION_METRICS)), 3600)


WORKER_UTILIZATION_SQL = f"""WITH {CLEAN_SAMPLES_SQL}
SELECT {_bucket_sql(3600)} AS bucket_start, labels['environment'] AS environment,
       labels['component'] AS component, metric, avg(value) AS mean_value
FROM c WHERE metric IN ('cpu_utilization', 'memory_utilization', 'disk_utilization') GROUP BY ALL
"""


def sustained_breaches(spark: SparkSession, tables_dir: str, rule: A.Rule = A.TASK_DURATION_WARNING) -> DataFrame:
    """Per-sample ok / pending / firing states of task durations above 600 s held 5 minutes."""
    return A.rule_breaches(_samples(spark, tables_dir), rule).select(
        "series_key", "ts", "value", "state", "run_start")


SUSTAINED_BREACHES_SQL = f"""WITH {CLEAN_SAMPLES_SQL}, {breaches_sql(A.TASK_DURATION_WARNING)}
SELECT series_key, ts, value, state, run_start FROM b
"""

EPISODE_COLUMNS = ["series_key", "state", "since", "severity", "until"]


def task_duration_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firing episodes of long task durations: warning above 600 s, critical above 900 s for key tasks."""
    return A.rule_episodes(_samples(spark, tables_dir),
                           [A.TASK_DURATION_WARNING, A.TASK_DURATION_CRITICAL]).select(*EPISODE_COLUMNS)


TASK_DURATION_ALERTS_SQL = f"""WITH {CLEAN_SAMPLES_SQL}, {episodes_sql(A.TASK_DURATION_WARNING, 'e1')},
{episodes_sql(A.TASK_DURATION_CRITICAL, 'e2')}
SELECT series_key, state, since, severity, until FROM e1
UNION ALL SELECT series_key, state, since, severity, until FROM e2
"""


def queue_time_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firing episodes of queue time above 300 s held 5 minutes."""
    return A.rule_episodes(_samples(spark, tables_dir), [A.QUEUE_TIME_WARNING]).select(*EPISODE_COLUMNS)


QUEUE_TIME_ALERTS_SQL = f"""WITH {CLEAN_SAMPLES_SQL}, {episodes_sql(A.QUEUE_TIME_WARNING, 'e')}
SELECT series_key, state, since, severity, until FROM e
"""


def schedule_delay_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firing episodes of schedule delay above 900 s held 5 minutes."""
    return A.rule_episodes(_samples(spark, tables_dir), [A.SCHEDULE_DELAY_WARNING]).select(*EPISODE_COLUMNS)


SCHEDULE_DELAY_ALERTS_SQL = f"""WITH {CLEAN_SAMPLES_SQL}, {episodes_sql(A.SCHEDULE_DELAY_WARNING, 'e')}
SELECT series_key, state, since, severity, until FROM e
"""

_ALL_EPISODES_SQL = ",\n".join(episodes_sql(r, f"e{i}") for i, r in enumerate(A.NOTIFYING_RULES))
_ALL_EPISODES_UNION = " UNION ALL ".join(f"SELECT * FROM e{i}" for i in range(len(A.NOTIFYING_RULES)))


def route_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every duration, queue-time and schedule-delay alert routed to its environment's channels."""
    return A.route(A.rule_episodes(_samples(spark, tables_dir), A.NOTIFYING_RULES))


ROUTE_ALERTS_SQL = f"""WITH {CLEAN_SAMPLES_SQL}, {_ALL_EPISODES_SQL},
routing(environment, severity, channel) AS (VALUES
  ('dev', 'WARNING', 'email'), ('dev', 'WARNING', 'chat_dev'),
  ('qa', 'WARNING', 'email'), ('qa', 'WARNING', 'chat_qa'),
  ('prod', 'CRITICAL', 'email'), ('prod', 'CRITICAL', 'chat_prod'), ('prod', 'CRITICAL', 'pager'))
SELECT e.series_key, e.since, e.environment, r.severity, r.channel
FROM (SELECT DISTINCT series_key, since, environment FROM ({_ALL_EPISODES_UNION})) e JOIN routing r USING (environment)
"""


def _firing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.firing_samples(_samples(spark, tables_dir), A.NOTIFYING_RULES)


_FIRING_SQL = ",\n".join(breaches_sql(r, f"b{i}") for i, r in enumerate(A.NOTIFYING_RULES)) + ",\nf AS (" + \
    " UNION ALL ".join(f"SELECT '{r.name}' AS policy, ts, series_key FROM b{i} WHERE state = 'firing'"
                       for i, r in enumerate(A.NOTIFYING_RULES)) + ")"


def throttle_alerts(spark: SparkSession, tables_dir: str, period_seconds: int = 3600) -> DataFrame:
    """Notifications actually sent: at most one per policy per hour from the last one sent."""
    return A.throttle(_firing(spark, tables_dir), period_seconds)


THROTTLE_ALERTS_SQL = f"""WITH RECURSIVE {CLEAN_SAMPLES_SQL}, {_FIRING_SQL},
d AS (SELECT policy, ts, min(series_key) AS series_key FROM f GROUP BY policy, ts),
sent(policy, ts) AS (
  SELECT policy, min(ts) FROM d GROUP BY policy
  UNION ALL
  SELECT s.policy, (SELECT min(d2.ts) FROM d d2 WHERE d2.policy = s.policy AND d2.ts >= s.ts + INTERVAL 3600 SECOND)
  FROM sent s WHERE s.ts IS NOT NULL)
SELECT s.policy, s.ts AS sent_at, d.series_key FROM sent s JOIN d ON d.policy = s.policy AND d.ts = s.ts
"""


def incident_sessions(spark: SparkSession, tables_dir: str, close_after_seconds: int = 86_400) -> DataFrame:
    """Incidents per policy: firing samples separated by less than 24 hours of silence."""
    return A.incidents(_firing(spark, tables_dir), close_after_seconds)


INCIDENT_SESSIONS_SQL = f"""WITH {CLEAN_SAMPLES_SQL}, {_FIRING_SQL},
d AS (SELECT DISTINCT policy, ts FROM f),
g AS (SELECT policy, ts, CASE WHEN lag(ts) OVER w IS NULL
                              OR epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 86400000000 THEN ts END AS open_ts
      FROM d WINDOW w AS (PARTITION BY policy ORDER BY ts)),
o AS (SELECT policy, ts, max(open_ts) OVER (PARTITION BY policy ORDER BY ts ROWS UNBOUNDED PRECEDING) AS opened_at
      FROM g)
SELECT policy, opened_at, max(f.ts) AS last_firing_at, max(f.ts) + INTERVAL 86400 SECOND AS closed_at,
       count(*) AS firing_samples, count(DISTINCT series_key) AS series
FROM f JOIN o USING (policy, ts) GROUP BY policy, opened_at
"""


def policy_state(spark: SparkSession, tables_dir: str, period_seconds: int = POLICY_PERIOD) -> DataFrame:
    """Hourly state of the duration / queue-time / delay policy and its three conditions."""
    return A.policy_state(_samples(spark, tables_dir), POLICY_CONDITIONS, period_seconds)


POLICY_STATE_SQL = f"""WITH {CLEAN_SAMPLES_SQL},
{",".join(breaches_sql(r, f"b{i}") for i, r in enumerate(POLICY_CONDITIONS))},
per AS ({" UNION ALL ".join(
    f"SELECT {_bucket_sql(POLICY_PERIOD)} AS bucket_start, '{r.name}' AS condition, "
    f"count(DISTINCT series_key) FILTER (WHERE state = 'firing') AS firing_series, "
    f"count(DISTINCT series_key) FILTER (WHERE state = 'firing') >= {r.trigger_count} AS met "
    f"FROM b{i} GROUP BY 1" for i, r in enumerate(POLICY_CONDITIONS))})
SELECT bucket_start, condition, firing_series, met, bool_or(met) OVER (PARTITION BY bucket_start) AS policy_firing
FROM per
"""


def alert_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch firing / resolved transitions of the task-duration rules (the result the stream version must equal)."""
    samples = _samples(spark, tables_dir)
    out = None
    for rule in [A.TASK_DURATION_WARNING, A.TASK_DURATION_CRITICAL]:
        t = A.transitions(A.rule_breaches(samples, rule)).select(
            "series_key", F.lit(rule.severity).alias("severity"), "ts", "transition")
        out = t if out is None else out.unionByName(t)
    return out


def scrape_steps(spark: SparkSession, tables_dir: str, metric: str | list[str]) -> DataFrame:
    """Each series' scrape step in microseconds: the smallest gap between its samples in the stored history."""
    samples = S.pick(_samples(spark, tables_dir), metric).where(S.is_counter() | ~F.isnan("value"))
    times = S.spread(samples.select(S.series_key().alias("series_key"), time_chunk("ts").alias(S.CHUNK), F.unix_micros("ts").alias("t")),
                     S.tasks_for(samples), "series_key", S.CHUNK)
    before = F.lag("t").over(Window.partitionBy("series_key", S.CHUNK).orderBy("t"))
    days = (times.withColumn("gap", F.nullif(F.col("t") - before, F.lit(0)))  # repeated samples have no gap
            .groupBy("series_key", S.CHUNK).agg(F.min("gap").alias("gap"), F.min("t").alias("first"), F.max("t").alias("last")))
    overnight = F.col("first") - F.lag("last").over(Window.partitionBy("series_key").orderBy(S.CHUNK))
    return days.withColumn("gap", F.least("gap", overnight)).groupBy("series_key").agg(F.min("gap").alias("step_us"))


def series_ratio(spark: SparkSession, tables_dir: str, period_seconds: int = 3600,
                 numerator: tuple[str, ...] = ("task_success_total",),
                 denominator: tuple[str, ...] = ("task_success_total", "task_failed_total"), by: str = "dag_id") -> DataFrame:
    """One aggregated counter over another, in percent, per label value and period: by default the task success rate."""
    cleaned = S.clean(S.pick(_samples(spark, tables_dir), sorted({*numerator, *denominator})))
    parts = S.with_contributions(cleaned).where("prev_ts is not null")
    value = F.col("contribution")
    sums = parts.groupBy(S.bucket_start(F.col("ts"), period_seconds).alias("bucket_start"), S.label(by).alias("group_value")).agg(
        F.coalesce(F.sum(F.when(F.col("metric").isin(*numerator), value)), F.lit(0.0)).alias("numerator"),
        F.sum(F.when(F.col("metric").isin(*denominator), value)).alias("denominator"))
    return sums.where("denominator is not null").withColumn("ratio_pct", F.try_divide("numerator", "denominator") * 100)


SERIES_RATIO_SQL = f"""WITH {CLEAN_SAMPLES_SQL},
p AS (SELECT metric, labels, ts, value, lag(value) OVER (PARTITION BY series_key ORDER BY ts) AS pv
      FROM c WHERE metric IN ('task_success_total', 'task_failed_total')),
q AS (SELECT {_bucket_sql(3600)} AS bucket_start, labels['dag_id'] AS group_value, metric,
             CASE WHEN value < pv THEN value ELSE value - pv END AS contrib FROM p WHERE pv IS NOT NULL),
g AS (SELECT bucket_start, group_value, coalesce(sum(contrib) FILTER (WHERE metric = 'task_success_total'), 0) AS numerator,
             sum(contrib) AS denominator FROM q GROUP BY ALL)
SELECT *, CASE WHEN denominator <> 0 THEN numerator / denominator * 100 END AS ratio_pct FROM g
"""


def _with_hour_before(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Hourly rows (``hour`` counts from the epoch) with ``before``: ``value`` of the same keys in the hour just before, or null."""
    both = rows.select(*keys, F.explode(F.array(
        F.struct("hour", F.col(value).alias("now"), F.lit(None).alias("before")),
        F.struct((F.col("hour") + 1).alias("hour"), F.lit(None).alias("now"), F.col(value).alias("before")))).alias("x")).select(*keys, "x.*")
    merged = both.groupBy(*keys, "hour").agg(F.max("now").alias(value), F.max("before").alias("before"))
    return merged.where(F.col(value).isNotNull())


def duration_trend_alerts(spark: SparkSession, tables_dir: str, climb: float = 300.0, least_tasks: int = 3) -> DataFrame:
    """Hourly change of each task's duration, and whether at least three tasks keep climbing by over 300 seconds an hour."""
    cleaned = S.clean(S.pick(_samples(spark, tables_dir), "task_duration_seconds"))
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).cast("long")
    last = cleaned.groupBy("series_key", S.CHUNK, hour.alias("hour")).agg(
        F.max_by("value", "ts").alias("value"), F.first(S.label("dag_id")).alias("dag_id"), F.first(S.label("task_id")).alias("task_id"))
    changes = _with_hour_before(last, ["series_key", "dag_id", "task_id"], "value").where("before is not null")
    tasks = changes.groupBy("hour", "dag_id", "task_id").agg(F.avg(F.col("value") - F.col("before")).alias("mean_change"))
    trend = _with_hour_before(tasks, ["dag_id", "task_id"], "mean_change")
    trend = trend.withColumn("rising", (F.col("mean_change") > climb) & F.coalesce(F.col("before") > climb, F.lit(False)))
    # One row per task and hour is left, so an hour's tasks fit one window.
    rising_tasks = F.count_if("rising").over(Window.partitionBy("hour"))
    return trend.select(F.timestamp_seconds(F.col("hour") * 3600).alias("bucket_start"), "dag_id", "task_id", "mean_change", "rising",
                        rising_tasks.alias("rising_tasks"), (rising_tasks >= least_tasks).alias("firing"))


DURATION_TREND_ALERTS_SQL = f"""WITH {CLEAN_SAMPLES_SQL},
h AS (SELECT series_key, any_value(labels) AS labels, {_bucket_sql(3600)} AS bucket_start, arg_max(value, ts) AS v
      FROM c WHERE metric = 'task_duration_seconds' GROUP BY ALL),
t AS (SELECT a.bucket_start, a.labels['dag_id'] AS dag_id, a.labels['task_id'] AS task_id, avg(a.v - b.v) AS mean_change
      FROM h a JOIN h b ON a.series_key = b.series_key AND a.bucket_start = b.bucket_start + INTERVAL 1 HOUR GROUP BY ALL),
r AS (SELECT t.*, t.mean_change > 300 AND coalesce(p.mean_change > 300, false) AS rising
      FROM t LEFT JOIN t p ON p.dag_id IS NOT DISTINCT FROM t.dag_id AND p.task_id IS NOT DISTINCT FROM t.task_id
                          AND t.bucket_start = p.bucket_start + INTERVAL 1 HOUR)
SELECT *, count(*) FILTER (WHERE rising) OVER w AS rising_tasks, count(*) FILTER (WHERE rising) OVER w >= 3 AS firing
FROM r WINDOW w AS (PARTITION BY bucket_start)
"""
