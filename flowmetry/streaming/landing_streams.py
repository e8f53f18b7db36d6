"""Structured Streaming over landed files: readiness windows and continuous ledger ingest.

The ledger ingest keeps its progress in the checkpoint (each landed file is
read once) and writes every micro-batch idempotently, keyed on the batch id:
the batch's lines are stored under ``_lines/day=<day>/batch=<id>`` (overwritten
on a retry), and the landing days the batch touches are recomputed from all
their lines (partition pruning reads only those days' folders) and replace
their partitions, all days in one job.  Cleaning therefore always
sees the whole day folder, as the daily ETL does, however the files were
spread over batches, stops and restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.operators import cleaning as C
from flowmetry.plans.etl import LEDGER_COLUMNS
from flowmetry.sinks.writers import replace_day_partitions

DAY_FOLDER = r"^landing/ledger/(\d{4}/\d{2}/\d{2})/[^/]+$"


def read_landed(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(source_dir))


def ready_windows(listing_stream: DataFrame, min_arrivals: int = 5, prefix: str = "landing/ledger/") -> DataFrame:
    """Hourly windows (from the epoch) of object arrivals under the prefix, kept when they reach N."""
    timed = listing_stream.withWatermark("updated", "1 hour")
    counts = (timed.where(F.col("name").startswith(prefix))
              .groupBy(F.window("updated", "1 hour")).agg(F.count("*").alias("arrivals")))
    return counts.where(F.col("arrivals") >= min_arrivals).select(F.col("window.start").alias("window_start"),
                                                                  "arrivals")


def clean_landed_days(lines: DataFrame, now: dt.datetime) -> DataFrame:
    """Landing days (``day``) each cleaned as the daily ETL does, keeping the first file name of repeated lines."""
    cols = [c for c in lines.columns if c not in ("source_file", "batch")]
    deduped = lines.groupBy(*cols).agg(F.min("source_file").alias("source_file"))
    cleaned = C.derive_profit(C.coerce_types(C.fill_by_type(deduped, skip=["source_file", "day"])))
    return C.add_etl_audit(cleaned, F.col("day"), now).select("day", *LEDGER_COLUMNS, "source_file")


def ingest_batch(output_dir: str, now: dt.datetime):
    def load(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date(F.regexp_extract("source_file", DAY_FOLDER, 1), "yyyy/MM/dd")
        lines = batch.where(F.col("source_file").rlike(DAY_FOLDER)).withColumns({"day": day, "batch": F.lit(batch_id)})
        days = [r.day for r in lines.select("day").distinct().collect()]
        if not days:
            return
        (lines.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(f"{output_dir}/_lines"))
        landed = batch.sparkSession.read.parquet(f"{output_dir}/_lines").where(F.col("day").isin(days))
        replace_day_partitions(clean_landed_days(landed, now), f"{output_dir}/ledger")
    return load


def ingest_ledger(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, schema,
                  now: dt.datetime | None = None, max_files_per_trigger: int = 2) -> DataFrame:
    """Catch up once on the landed ledger files and return the cleaned output table."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    q = (read_landed(spark, source_dir, schema, max_files_per_trigger).writeStream
         .foreachBatch(ingest_batch(output_dir, now)).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{output_dir}/ledger").select(*LEDGER_COLUMNS, "source_file")
