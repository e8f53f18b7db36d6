"""File sources: headed CSV with inferred types, JSON records, typed loads and dated day folders.

CSV is read by Spark's own reader (parallel across files and splits).  The
null tokens of pandas-style exports (``NA``, ``N/A``, ``null``, ``NaN`` and
empty fields) are read as missing values.  Files of different headers are
read one header at a time and stacked by column name.
"""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetry.operators.cleaning import union_by_name
from flowmetry.sinks import writers as W

# Text that pandas-style exports write for a missing value.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def _blank_to_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.simpleString() == "string":
            c = F.when(F.trim(c).isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


CSV_NAME = r"(?i)\.csv(\.(gz|bz2|zst|snappy|lz4|deflate))?$"


def is_csv(name: str) -> bool:
    """Whether a file name says CSV, in any case and compressed or not."""
    return re.search(CSV_NAME, name) is not None


def csv_files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The CSV files directly in ``folder``, grouped by their header line.

    Only the first line of each file is read here, many files at a time; the rows are read by the executors.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    found, paths = fs.listFiles(root, False), []
    while found.hasNext():
        status = found.next()
        if is_csv(status.getPath().getName()) and status.getLen() > 0:
            paths.append(status.getPath())

    def header(path) -> str:
        codec = codecs.getCodec(path)
        stream = codec.createInputStream(fs.open(path)) if codec else fs.open(path)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            return (reader.readLine() or "").strip()
        finally:
            reader.close()

    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for path, line in zip(paths, pool.map(header, paths)):
            groups.setdefault(line, []).append(path.toString())
    return groups


def read_csv_files(spark: SparkSession, paths: list[str] | str, infer_types: bool = True,
                   source_column: str | None = None) -> DataFrame:
    """Headed CSV files with quoted newlines allowed; null tokens become missing values.

    A folder is read one header layout at a time and the layouts are stacked
    by column name.  Types are inferred after the null tokens are removed, so a
    column holding numbers and ``NA`` is numeric.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    groups: list[list[str]] = []
    for p in paths:
        if is_csv(p):
            groups.append([p])
        else:
            groups.extend(csv_files_by_header(spark, p).values())
    if not groups:
        raise FileNotFoundError(f"no CSV files with rows in {', '.join(paths)}")
    frames = []
    for group in groups:
        raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
               .option("mode", "PERMISSIVE").csv(group))
        if source_column:
            raw = raw.select("*", F.col("_metadata.file_path").alias(source_column))
        cleaned = _blank_to_null(raw)
        if infer_types:
            cleaned = infer_column_types(cleaned)
        frames.append(cleaned)
    return union_by_name(frames)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Cast text columns whose every non-null value is an integer, decimal or boolean text."""
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not text:
        return df
    checks = []
    for i, name in enumerate(text):
        c = F.col(f"`{name}`")
        checks += [F.bool_and(c.isNull() | c.try_cast("bigint").isNotNull()).alias(f"l{i}"),
                   F.bool_and(c.isNull() | c.try_cast("double").isNotNull()).alias(f"d{i}"),
                   F.bool_and(c.isNull() | F.lower(c).isin("true", "false")).alias(f"b{i}"),
                   F.count(c).alias(f"n{i}")]
    # One aggregate over the data decides every column's type.
    r = df.agg(*checks).first().asDict()
    kinds = {}
    for i, name in enumerate(text):
        if r[f"n{i}"]:
            kinds[name] = "bigint" if r[f"l{i}"] else "double" if r[f"d{i}"] else "boolean" if r[f"b{i}"] else None
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        kind = kinds.get(f.name)
        if kind == "boolean":
            c = F.lower(c) == "true"
        elif kind:
            c = c.try_cast(kind)
        out.append(c.alias(f.name))
    return df.select(*out)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """JSON files holding one object or a list of objects, as one row per object."""
    return spark.read.option("multiLine", True).json(path)


def _typed(rows: DataFrame, columns: str) -> DataFrame:
    """``source_file`` and the given columns (DDL) in order; absent ones are null, and text that is no value of its type fails."""
    source = F.col("source_file") if "source_file" in rows.columns else F.col("_metadata.file_path")
    wanted = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(columns)]
    return rows.select(source.alias("source_file"), *wanted)


CSV_GLOB = "*.[cC][sS][vV]*"


def _decoded(text: Column) -> Column:
    """``%2F`` and the like as characters; a plus sign stays one."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and first line (``header``) of every CSV file in and below ``folder``, read by the executors."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", CSV_GLOB).text(folder)
    starts = lines.where((F.col("_metadata.file_block_start") == 0) & F.col("_metadata.file_name").rlike(CSV_NAME))
    numbered = starts.select(F.col("_metadata.file_path").alias("path"), F.trim("value").alias("header"), F.monotonically_increasing_id().alias("line"))
    return numbered.groupBy("path").agg(F.min_by("header", "line").alias("header"))


def load_csv_table(spark: SparkSession, folder: str, columns: str, table_path: str) -> DataFrame:
    """Replace a table with the rows of all CSV files in and below ``folder``, and return it.

    ``columns`` (DDL) names what to load. Files may have different headers: columns are matched by name, and those a
    file lacks are null. Fields that are a null token become null, all other text stays as it is. ``source_file`` is the
    file's path, or the value of a ``source_file=`` folder. Without any row the table is left alone and the load fails.

    All files are read in one scan by position; each file's header then tells which column a position is.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    first_lines = _first_lines(spark, folder).persist()
    try:
        layouts = {r.header: reader.csv(unquote(r.path)).columns for r in first_lines.groupBy("header").agg(F.min("path").alias("path")).collect()}
        if not layouts:
            raise W.EmptyInputError(f"no CSV files with rows in {folder}")
        positions = ", ".join(f"c{i} string" for i in range(max(map(len, layouts.values()))))
        rows = reader.schema(positions).option("recursiveFileLookup", True).option("pathGlobFilter", CSV_GLOB).csv(folder)
        rows = rows.where(F.col("_metadata.file_name").rlike(CSV_NAME)).select("*", F.col("_metadata.file_path").alias("path"))
        if len(layouts) > 1:
            rows = rows.join(first_lines, "path")
        else:
            rows = rows.withColumn("header", F.lit(next(iter(layouts))))

        def value(name: str) -> Column:
            found = [F.when(F.col("header") == header, F.col(f"c{names.index(name)}")) for header, names in layouts.items() if name in names]
            text = F.coalesce(*found, F.lit(None).cast("string"))
            return F.when(~text.isin(NULL_TOKENS), text)

        in_folder = F.regexp_extract("path", "/source_file=([^/]*)/", 1)
        source = F.when(in_folder == "", F.col("path")).when(in_folder != "__HIVE_DEFAULT_PARTITION__", _decoded(_decoded(in_folder)))
        if any("source_file" in names for names in layouts.values()):
            source = F.coalesce(F.when(in_folder == "", value("source_file")), source)
        W.write_table(rows.select(source.alias("source_file"), *(value(f.name).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(columns))), table_path)
    finally:
        first_lines.unpersist()
    return spark.read.parquet(table_path)


def load_json_table(spark: SparkSession, folder: str, columns: str, table_path: str) -> DataFrame:
    """Replace a table with the objects of all JSON files in ``folder``, each one object or a list of them, and return it.

    Keys that an object lacks are null, text stays as it is, and a file that isn't valid JSON fails the load.
    """
    rows = spark.read.schema(columns).option("multiLine", True).option("mode", "FAILFAST").json(folder)
    W.write_table(_typed(rows, columns), table_path)
    return spark.read.parquet(table_path)


def date_partition_path(prefix: str, day: dt.date) -> str:
    """``prefix/YYYY/MM/DD/`` for a run date."""
    return f"{prefix.rstrip('/')}/{day:%Y/%m/%d}/"


def read_date_partition(spark: SparkSession, prefix: str, day: dt.date) -> DataFrame:
    """Every CSV file of the run date's folder, with the file each line came from."""
    return read_csv_files(spark, date_partition_path(prefix, day), source_column="source_file")
