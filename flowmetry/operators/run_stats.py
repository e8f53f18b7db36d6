"""Analytics over task-attempt and pipeline-run history.

All functions take the run tables as DataFrames and return DataFrames.  Group
keys are fine-grained or pre-aggregated on the map side, so a pipeline that
holds a large share of attempts does not land in one task; percentiles use the
two-pass exact method of :mod:`flowmetry.operators.quantiles`.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetry.operators.ordered import time_chunk, with_previous, with_running_max
from flowmetry.operators.quantiles import exact_percentile
from flowmetry.session import ensure_checkpoint_dir

INSTANCE_KEYS = ["dag_id", "task_id", "run_id", "map_index"]


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in (fractional) seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def bucket_start(ts: Column, period_seconds: int) -> Column:
    """Start of the ``[start, start + period)`` bucket holding ``ts``, counted from the epoch."""
    width = period_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)).cast("long") * F.lit(width))


def daily_duration_p95(task_runs: DataFrame) -> DataFrame:
    """Exact 95th percentile of attempt duration per (UTC day of end_date, dag_id)."""
    attempts = task_runs.where(F.col("duration").isNotNull()).dropDuplicates()
    return exact_percentile(
        attempts.select(F.to_date("end_date").alias("day"), "dag_id", "duration"),
        ["day", "dag_id"], "duration", 0.95, out="p95", count_out="attempts")


def approx_daily_duration_p95(task_runs: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Sketch-based daily p95 per pipeline; counts are exact.

    The value wanted is the one at the whole position nearest to 0.95 * (n - 1), whose share of the rows below depends
    on n in small groups.  The sketch is asked for a row of shares, and the one that meets the position is taken.
    """
    attempts = task_runs.where(F.col("duration").isNotNull()).dropDuplicates()
    shares = [i / 200 for i in range(150, 192)]
    sketched = attempts.groupBy(F.to_date("end_date").alias("day"), "dag_id").agg(
        F.percentile_approx("duration", shares, accuracy).alias("values"), F.count("*").alias("attempts"))
    share = (F.round(0.95 * (F.col("attempts") - 1)) + 0.5) / F.col("attempts")
    nearest = F.greatest(F.round(share * 200).cast("int") - 150, F.lit(0))
    return sketched.select("day", "dag_id", F.get("values", nearest).alias("p95"), "attempts")


def daily_run_duration_p95(dag_runs: DataFrame) -> DataFrame:
    """Exact 95th percentile of run duration per (UTC day of end_date, dag_id)."""
    runs = dag_runs.select(F.to_date("end_date").alias("day"), "dag_id",
                           seconds_between(F.col("start_date"), F.col("end_date")).alias("seconds")).where("seconds is not null")
    return exact_percentile(runs, ["day", "dag_id"], "seconds", 0.95, out="p95", count_out="runs")


def daily_queue_p95(task_runs: DataFrame) -> DataFrame:
    """Exact 95th percentile of queue time (start - queued) per (UTC day of start, pool)."""
    attempts = (task_runs.where(F.col("queued_at").isNotNull() & F.col("start_date").isNotNull())
                .dropDuplicates())
    return exact_percentile(
        attempts.select(F.to_date("start_date").alias("day"), "pool",
                        seconds_between(F.col("queued_at"), F.col("start_date")).alias("queue_seconds")),
        ["day", "pool"], "queue_seconds", 0.95, out="p95", count_out="attempts")


def slowest_tasks(task_runs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest successful attempts (distinct rows), ranked with a full tie-break.

    Every one of the top ``k`` distinct rows has a duration at least the k-th
    largest distinct duration, so only rows at or above that value are
    de-duplicated and sorted; the cut-off comes from a distinct on one column
    (combined on the map side) and is at most ``k`` numbers.
    """
    order = [F.col("duration").desc(), *[F.col(c).asc() for c in INSTANCE_KEYS]]
    done = task_runs.where((F.col("state") == "success") & F.col("duration").isNotNull())
    top_values = [r[0] for r in done.select("duration").distinct().orderBy(F.col("duration").desc()).limit(k).collect()]
    if top_values:
        smallest = min(top_values, key=lambda v: (v != v, v))  # NaN counts as the largest, as in Spark
        done = done.where(F.col("duration") >= F.lit(smallest))
    top = (done.dropDuplicates()
           .select(*INSTANCE_KEYS, "duration")
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *INSTANCE_KEYS, "duration")


def most_failing_dags(dag_runs: DataFrame, k: int = 10) -> DataFrame:
    """Pipelines with the most failed runs and their failure share."""
    per_dag = (dag_runs.groupBy("dag_id")
               .agg(F.count_if(F.col("state") == "failed").alias("failed_runs"),
                    F.count("*").alias("total_runs"))
               .where(F.col("failed_runs") > 0))
    order = [F.col("failed_runs").desc(), F.col("dag_id").asc()]
    top = per_dag.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "dag_id", "failed_runs", "total_runs",
                      (F.col("failed_runs") / F.col("total_runs") * 100.0).alias("failure_pct"))


def retry_counts(task_runs: DataFrame) -> DataFrame:
    """Per (day of execution_date, dag_id): instances, instances that retried, retries spent."""
    instances = (task_runs.groupBy(F.to_date("execution_date").alias("day"), *INSTANCE_KEYS)
                 .agg(F.max("try_number").alias("max_try")))
    return (instances.groupBy("day", "dag_id")
            .agg(F.count("*").alias("instances"),
                 F.count_if(F.col("max_try") > 1).alias("retried_instances"),
                 F.coalesce(F.sum(F.col("max_try") - 1), F.lit(0)).cast("long").alias("retries")))


def duration_stats(task_runs: DataFrame) -> DataFrame:
    """Per task: n, mean, exact median, min, max and sample standard deviation (0 for one attempt)."""
    attempts = (task_runs.where(F.col("duration").isNotNull()).dropDuplicates()
                .select("dag_id", "task_id", "duration"))
    ensure_checkpoint_dir(task_runs.sparkSession)
    attempts = attempts.checkpoint(eager=True)
    basic = (attempts.groupBy("dag_id", "task_id")
             .agg(F.count("*").alias("n"), F.avg("duration").alias("mean"),
                  F.min("duration").alias("min"), F.max("duration").alias("max"),
                  F.stddev_samp("duration").alias("sd")))
    median = exact_percentile(attempts, ["dag_id", "task_id"], "duration", 0.5, out="median", count_out="__m", prepared=True)
    return (basic.join(median.drop("__m"), ["dag_id", "task_id"], "left")
            .select("dag_id", "task_id", "n", "mean", "median", "min", "max",
                    F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("sd")).alias("stddev")))


def duration_vs_baseline(task_runs: DataFrame, baseline: tuple[str, str], current: tuple[str, str],
                         max_pct: float = 10.0) -> DataFrame:
    """Mean duration per task in a current window against a baseline window (half-open, on start_date)."""
    attempts = task_runs.where(F.col("duration").isNotNull()).dropDuplicates()

    def window_mean(bounds: tuple[str, str], name: str) -> DataFrame:
        lo, hi = (F.lit(b).cast("timestamp") for b in bounds)
        return (attempts.where((F.col("start_date") >= lo) & (F.col("start_date") < hi))
                .groupBy("dag_id", "task_id").agg(F.avg("duration").alias(name)))

    both = window_mean(baseline, "baseline_mean").join(window_mean(current, "current_mean"), ["dag_id", "task_id"])
    diff = F.col("current_mean") - F.col("baseline_mean")
    pct = F.try_divide(diff, F.col("baseline_mean")) * 100.0
    return both.select("dag_id", "task_id", "baseline_mean", "current_mean", diff.alias("difference"),
                       pct.alias("pct_change"), F.coalesce(pct <= max_pct, F.lit(False)).alias("passed"))


def state_distribution(task_runs: DataFrame) -> DataFrame:
    """Attempts and share per (environment, state) among distinct attempts; null state is a group."""
    counts = task_runs.dropDuplicates().groupBy("environment", "state").agg(F.count("*").alias("attempts"))
    total = F.sum("attempts").over(Window.partitionBy("environment"))
    return counts.select("environment", "state", "attempts", (F.col("attempts") / total * 100.0).alias("share_pct"))


def success_rate(task_runs: DataFrame, period_seconds: int = 86_400, grouping: str = "dag_id") -> DataFrame:
    """Success rate of finished attempts per period bucket and group ('overall', 'dag_id' or 'operator')."""
    if grouping not in ("overall", "dag_id", "operator"):
        raise ValueError(f"unknown grouping {grouping!r}")
    finished = (task_runs.where(F.col("state").isin("success", "failed") & F.col("end_date").isNotNull())
                .dropDuplicates())
    group = F.lit("") if grouping == "overall" else F.col(grouping)
    agg = (finished.groupBy(bucket_start(F.col("end_date"), period_seconds).alias("bucket_start"),
                            group.alias("group_value"))
           .agg(F.count_if(F.col("state") == "success").alias("successes"),
                F.count_if(F.col("state") == "failed").alias("failures")))
    return agg.withColumn("success_rate",
                          F.col("successes") / (F.col("successes") + F.col("failures")) * 100.0)


def threshold_band(value: Column, bands: list[tuple[float, str]]) -> Column:
    """Band of ``value``: the label of the highest lower bound it reaches; bands are (bound, label)."""
    ordered = sorted(bands, key=lambda b: b[0], reverse=True)
    expr = None
    for bound, label in ordered:
        expr = F.when(value >= bound, F.lit(label)) if expr is None else expr.when(value >= bound, F.lit(label))
    return expr


# Colour bands of a success-rate panel: red from 0, yellow from 95, green from 99.
SUCCESS_RATE_BANDS = [(0.0, "RED"), (95.0, "YELLOW"), (99.0, "GREEN")]


def success_rate_bands(task_runs: DataFrame) -> DataFrame:
    rates = success_rate(task_runs, 86_400, "dag_id")
    return rates.select("bucket_start", F.col("group_value").alias("dag_id"), "success_rate",
                        threshold_band(F.col("success_rate"), SUCCESS_RATE_BANDS).alias("band"))


def latest_success_per_dag(dag_runs: DataFrame) -> DataFrame:
    """Most recent successful run per pipeline (latest execution_date, then larger id)."""
    best = (dag_runs.where(F.col("state") == "success")
            .groupBy("dag_id")
            .agg(F.max_by(F.struct("id", "run_id", "execution_date", "end_date"),
                          F.struct("execution_date", "id")).alias("r")))
    return best.select("dag_id", "r.id", "r.run_id", "r.execution_date", "r.end_date")


def orphan_task_runs(task_runs: DataFrame, dag_runs: DataFrame) -> DataFrame:
    """(dag_id, run_id) pairs of task attempts with no run row, and their row counts."""
    per_run = (task_runs.where(F.col("dag_id").isNotNull() & F.col("run_id").isNotNull())
               .groupBy("dag_id", "run_id").agg(F.count("*").alias("orphan_rows")))
    runs = dag_runs.select("dag_id", "run_id")
    return per_run.join(runs, ["dag_id", "run_id"], "left_anti")


def failure_alerts(task_runs: DataFrame, max_text: int = 2000) -> DataFrame:
    """Alert rows for failed attempts: level, subject, bounded exception text and metric name."""
    failed = task_runs.where(F.col("state") == "failed").dropDuplicates()
    text = F.concat(F.lit("task failed after "), F.col("try_number").cast("string"), F.lit(" of "),
                    F.col("max_tries").cast("string"), F.lit(" tries on "),
                    F.coalesce(F.col("hostname"), F.lit("unknown")))
    bounded = F.when(F.length(text) > max_text,
                     F.concat(F.substring(text, 1, max_text), F.lit("...[truncated]"))).otherwise(text)
    return failed.select(
        "dag_id", "task_id", "run_id", "try_number",
        F.lit("ERROR").alias("level"), F.lit(2).alias("level_rank"),
        F.concat(F.lit("Alert: ERROR in "), F.col("dag_id"), F.lit("."), F.col("task_id")).alias("subject"),
        bounded.alias("exception_text"),
        F.lit("alert_error").alias("metric_name"),
        F.coalesce(F.col("end_date"), F.col("recorded_at")).alias("alert_time"))


def constraint_violations(dag_runs: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Primary-key, unique and not-null violations of the run tables' declared constraints."""
    def dupes(df: DataFrame, table: str, name: str, keys: list[str]) -> DataFrame:
        return (df.groupBy(*keys).agg(F.count("*").alias("violations"))
                .where(F.col("violations") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                        F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                        "violations"))

    def nulls(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("col"), F.col(c).alias("n")) for c in cols])).alias("s"))
        return (stacked.where(F.col("s.n") > 0)
                .select(F.lit(table).alias("table_name"),
                        F.concat(F.lit(f"nn_{table}_"), F.col("s.col")).alias("constraint_name"),
                        F.col("s.col").alias("key_value"), F.col("s.n").alias("violations")))

    parts = [
        dupes(dag_runs, "dag_runs", "pk_dag_runs", ["id"]),
        dupes(dag_runs, "dag_runs", "uq_dag_runs_run", ["dag_id", "run_id"]),
        dupes(task_runs, "task_runs", "pk_task_runs", ["dag_id", "task_id", "run_id", "map_index", "try_number"]),
        nulls(dag_runs, "dag_runs", ["dag_id", "run_id", "state"]),
        nulls(task_runs, "task_runs", ["dag_id", "run_id", "state"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hourly_pool_load(task_runs: DataFrame) -> DataFrame:
    """Peak and mean of attempts running and queued at once, per pool and UTC hour that any of them touches.

    Each span is cut at full hours; within an hour, starts and ends are summed per moment before they are put in order,
    and an end counts with the starts of the same moment, so attempts that follow each other don't overlap.
    """
    hour = 3_600_000_000
    queued = F.struct(F.lit("queued").alias("kind"), F.unix_micros("queued_at").alias("begin"), F.unix_micros("start_date").alias("end"))
    running = F.struct(F.lit("running").alias("kind"), F.unix_micros("start_date").alias("begin"), F.unix_micros("end_date").alias("end"))
    spans = task_runs.dropDuplicates().select("pool", F.explode(F.array(queued, running)).alias("s")).select("pool", "s.*").where("begin < end")
    hours = F.sequence(F.floor(F.col("begin") / hour), F.floor((F.col("end") - 1) / hour))
    cut = spans.withColumn("hour", F.explode(hours)).select(
        "pool", "hour", "kind", F.greatest("begin", F.col("hour") * hour).alias("begin"), F.least("end", (F.col("hour") + 1) * hour).alias("end"))
    moments = cut.select("pool", "hour", "kind", F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("m"))
    summed = moments.groupBy("pool", "hour", "kind", "m.at").agg(F.sum("m.change").alias("change"))
    # The attempts of an hour last as long as the sum of all ends less the sum of all begins.
    at_once = F.sum("change").over(Window.partitionBy("pool", "hour", "kind").orderBy("at"))
    loads = summed.withColumn("at_once", at_once).groupBy("pool", "hour").agg(*(
        x for kind in ("running", "queued") for x in (
            F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("at_once"))), F.lit(0)).alias(f"peak_{kind}"),
            F.coalesce(F.sum(F.when(F.col("kind") == kind, -F.col("change") * (F.col("at") - F.col("hour") * hour))) / hour, F.lit(0.0)).alias(f"mean_{kind}"))))
    return loads.select(F.timestamp_micros(F.col("hour") * hour).alias("hour"), "pool", "peak_running", "peak_queued", "mean_running", "mean_queued")


def dag_recovery(dag_runs: DataFrame) -> DataFrame:
    """Every streak of failed runs of a pipeline, and the success that ended it.

    All runs after the same success, up to and including the next one, form a group: a streak and its end.
    """
    runs = dag_runs.where(F.col("state").isin("success", "failed")).select(
        "dag_id", "id", "execution_date", "end_date", (F.col("state") == "failed").alias("failed"),
        F.struct("execution_date", "id").alias("place"), time_chunk(F.col("execution_date")).alias("chunk"))
    succeeded = runs.withColumn("success", F.when(~F.col("failed"), F.col("place")))
    latest = with_running_max(succeeded, ["dag_id"], "place", "success", "chunk", "latest")
    grouped = with_previous(latest, ["dag_id"], "place", ["latest"], "chunk").groupBy("dag_id", "prev_latest")
    run = F.struct("id", "execution_date", "end_date")
    streaks = grouped.agg(F.count_if("failed").alias("failed_runs"),
                          F.min_by(F.when(F.col("failed"), run), F.when(F.col("failed"), F.col("place"))).alias("first"),
                          F.max(F.when(~F.col("failed"), run)).alias("recovered"))
    return streaks.where("failed_runs > 0").select(
        "dag_id", F.col("first.id").alias("first_failed_id"), F.col("first.execution_date").alias("failed_from"), "failed_runs",
        F.col("recovered.id").alias("recovered_id"), seconds_between(F.col("first.end_date"), F.col("recovered.end_date")).alias("recovery_seconds"))


def task_state_changes(task_runs: DataFrame) -> DataFrame:
    """Per export day, the task instances whose current observation is new or differs from that of the day before.

    Each day's best observation is found first, so an instance holds one row per day when its days are put in order.
    """
    compared = ["try_number", "state", "end_date", "duration"]
    duration = F.when(~F.isnan("duration"), F.col("duration"))
    seen = F.struct("try_number", "recorded_at", F.col("state").isNotNull().alias("known"), "end_date", duration.alias("duration"), "state")
    daily = task_runs.groupBy(*INSTANCE_KEYS, F.to_date("recorded_at").alias("day")).agg(F.max(seen).alias("seen"))
    days = Window.partitionBy(*INSTANCE_KEYS).orderBy("day")
    current = daily.withColumn("seen", F.max("seen").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    current = current.withColumn("before", F.lag("seen").over(days))
    same = reduce(and_, (F.col(f"seen.{c}").eqNullSafe(F.col(f"before.{c}")) for c in compared))
    change = F.when(F.col("before").isNull(), "added").when(~same, "changed")
    return current.withColumn("change", change).where("change is not null").select(
        "day", *INSTANCE_KEYS, "change", *(f"seen.{c}" for c in compared),
        F.col("before.try_number").alias("previous_try_number"), F.col("before.state").alias("previous_state"))
