"""Landing-bucket listings: prefix listings, object URIs, readiness of day folders, per-file counts."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_objects(listing: DataFrame, prefix: str, delimiter: str | None = None) -> DataFrame:
    """Objects under ``prefix``; with '/' only the first level, plus one row per next-level folder."""
    under = listing.where(F.col("name").startswith(prefix))
    files = under.select("name", "size", "updated", F.lit(False).alias("is_prefix"))
    if not delimiter:
        return files
    rest = F.substring(F.col("name"), len(prefix) + 1, 1 << 30)
    flat = under.where(~rest.contains(delimiter)).select("name", "size", "updated", F.lit(False).alias("is_prefix"))
    folders = (under.where(rest.contains(delimiter))
               .select(F.concat(F.lit(prefix), F.substring_index(rest, delimiter, 1), F.lit(delimiter)).alias("name"))
               .distinct()
               .select("name", F.lit(None).cast("bigint").alias("size"), F.lit(None).cast("timestamp").alias("updated"),
                       F.lit(True).alias("is_prefix")))
    return flat.unionByName(folders)


def object_uri(bucket, name, scheme: str = "gs://"):
    """scheme + bucket + '/' + name, after removing one leading scheme and then one leading '/' from name."""
    path = F.regexp_replace(F.regexp_replace(name, "^" + re.escape(scheme), ""), "^/", "")
    return F.concat(F.lit(scheme), bucket, F.lit("/"), path)


def day_prefix(day: dt.date, root: str = "landing/ledger/") -> str:
    return f"{root}{day:%Y/%m/%d}/"


def prefix_readiness(listing: DataFrame, days: list[dt.date], min_objects: int = 1,
                     root: str = "landing/ledger/") -> DataFrame:
    """Per day: objects whose name starts with the day's prefix (markers and empty files included)."""
    spark = listing.sparkSession
    wanted = spark.createDataFrame([(day_prefix(d, root),) for d in days], "subject string")
    found = (listing.select(F.regexp_extract("name", "^(" + re.escape(root) + r"\d{4}/\d{2}/\d{2}/)", 1).alias("subject"))
             .where(F.col("subject") != "").groupBy("subject").agg(F.count("*").alias("n")))
    # ``wanted`` holds one row per requested day: a parameter-sized side.
    joined = found.join(F.broadcast(wanted), "subject", "right")
    observed = F.coalesce(F.col("n"), F.lit(0))
    return joined.select(F.lit("prefix_objects").alias("check"), "subject", observed.cast("string").alias("observed"),
                         F.lit(str(min_objects)).alias("expected"), (observed >= min_objects).alias("passed"))


def file_record_counts(listing: DataFrame, lines: DataFrame, now: dt.datetime,
                       root: str = "landing/ledger/") -> DataFrame:
    """Per landed CSV object: lines with and without the header, size and status."""
    files = listing.where(F.col("name").startswith(root) & F.col("name").endswith(".csv")).select("name", "size")
    counts = lines.groupBy(F.col("source_file").alias("name")).agg(F.count("*").alias("record_count"))
    joined = files.join(counts, "name", "left")
    rc = F.coalesce(F.col("record_count"), F.lit(0)).cast("long")
    return joined.select("name", rc.alias("record_count"),
                         F.when(F.col("size") > 0, rc + 1).otherwise(F.lit(0)).cast("long").alias("line_count"),
                         F.col("size").alias("size_bytes"),
                         F.when(F.col("size") == 0, "empty").otherwise("processed").alias("status"),
                         F.lit(now).cast("timestamp").alias("processed_at"))
