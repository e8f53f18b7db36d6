"""Jobs over the landing bucket's listing and the source-check findings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flowmetry.operators import findings as FD
from flowmetry.operators import landing as L
from flowmetry.session import scratch_dir
from flowmetry.sinks.writers import append_rows
from flowmetry.sources.tables import read_table

LIST_PREFIX, LIST_DELIMITER = "landing/ledger/2026/", "/"
URI_SCHEME = "gs://"
READINESS_DAYS = [dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 2, 15), dt.date(2026, 3, 8),
                  dt.date(2026, 3, 31)]
READINESS_MIN_OBJECTS = 1


def list_landing_files(spark: SparkSession, tables_dir: str, prefix: str = LIST_PREFIX,
                       delimiter: str | None = LIST_DELIMITER) -> DataFrame:
    """Objects under the 2026 landing prefix, one level deep, with the month folders below it."""
    return L.list_objects(read_table(spark, tables_dir, "object_listing"), prefix, delimiter)


LIST_LANDING_FILES_SQL = f"""
WITH u AS (SELECT name, size, updated, substr(name, {len(LIST_PREFIX) + 1}) AS rest
           FROM object_listing WHERE starts_with(name, '{LIST_PREFIX}'))
SELECT name, size, updated, false AS is_prefix FROM u WHERE NOT contains(rest, '/')
UNION ALL
SELECT DISTINCT '{LIST_PREFIX}' || split_part(rest, '/', 1) || '/', NULL::BIGINT, NULL::TIMESTAMPTZ, true
FROM u WHERE contains(rest, '/')
"""


def object_uris(spark: SparkSession, tables_dir: str, scheme: str = URI_SCHEME) -> DataFrame:
    """Full URI of every listed object."""
    listing = read_table(spark, tables_dir, "object_listing")
    return listing.select("generation", L.object_uri(listing["bucket"], listing["name"], scheme).alias("uri"))


OBJECT_URIS_SQL = f"""
SELECT generation, '{URI_SCHEME}' || bucket || '/' ||
       regexp_replace(regexp_replace(name, '^{URI_SCHEME}', ''), '^/', '') AS uri
FROM object_listing
"""


def landing_readiness(spark: SparkSession, tables_dir: str, days: list[dt.date] | None = None,
                      min_objects: int = READINESS_MIN_OBJECTS) -> DataFrame:
    """Whether each run date's landing folder holds at least ``min_objects`` objects."""
    return L.prefix_readiness(read_table(spark, tables_dir, "object_listing"), days or READINESS_DAYS, min_objects)


LANDING_READINESS_SQL = f"""
WITH w(subject) AS (VALUES {", ".join(f"('{L.day_prefix(d)}')" for d in READINESS_DAYS)})
SELECT 'prefix_objects' AS "check", w.subject, CAST(count(o.name) AS VARCHAR) AS observed,
       '{READINESS_MIN_OBJECTS}' AS expected, count(o.name) >= {READINESS_MIN_OBJECTS} AS passed
FROM w LEFT JOIN object_listing o ON starts_with(o.name, w.subject) GROUP BY w.subject
"""


def file_record_counts_rows(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Per landed CSV object: record and line counts, size and status."""
    return L.file_record_counts(read_table(spark, tables_dir, "object_listing"),
                                read_table(spark, tables_dir, "etl_rows"),
                                now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0))


def file_record_counts(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                       log_path: str | None = None) -> DataFrame:
    """Append per-file counts to the ingest log and return what was appended."""
    rows = file_record_counts_rows(spark, tables_dir, now)
    path = log_path or f"{scratch_dir(spark, 'ingest_log')}/log"
    append_rows(rows, path)
    return spark.read.parquet(path)


FILE_RECORD_COUNTS_SQL_TEMPLATE = """
SELECT o.name, coalesce(c.n, 0) AS record_count,
       CASE WHEN o.size > 0 THEN coalesce(c.n, 0) + 1 ELSE 0 END AS line_count, o.size AS size_bytes,
       CASE WHEN o.size = 0 THEN 'empty' ELSE 'processed' END AS status, TIMESTAMPTZ '{now}' AS processed_at
FROM object_listing o LEFT JOIN (SELECT source_file, count(*) AS n FROM etl_rows GROUP BY 1) c ON c.source_file = o.name
WHERE starts_with(o.name, 'landing/ledger/') AND ends_with(o.name, '.csv')
"""


def finding_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings, files, failing and passing files per severity and category."""
    return FD.rollup(read_table(spark, tables_dir, "dag_findings"))


FINDING_ROLLUP_SQL = """
WITH f AS (SELECT upper(trim(severity)) AS severity, split_part(component, '.', 1) AS category, file_path
           FROM dag_findings),
b AS (SELECT file_path, bool_or(severity IN ('ERROR', 'CRITICAL')) AS fails FROM f GROUP BY 1)
SELECT severity, category, count(*) AS findings, count(DISTINCT file_path) AS files,
       count(DISTINCT CASE WHEN fails THEN file_path END) AS failed_files,
       count(DISTINCT file_path) - count(DISTINCT CASE WHEN fails THEN file_path END) AS passed_files
FROM f JOIN b USING (file_path) GROUP BY severity, category
"""


def top_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent severity and message pairs."""
    return FD.top_pairs(read_table(spark, tables_dir, "dag_findings"), 10)


TOP_FINDINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, upper(trim(severity)), message COLLATE "C") AS INTEGER) AS rank,
       upper(trim(severity)) AS severity, message, count(*) AS findings
FROM dag_findings GROUP BY 2, 3 ORDER BY rank LIMIT 10
"""
