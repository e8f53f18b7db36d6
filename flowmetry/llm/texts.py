"""What the text operators share: measuring whole texts in Arrow batches, and dropping decided rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.session import scratch_dir

#: The name of the column that tells rows apart, even where an id is null or repeated with another text.
ROW_KEY = "row_key__"


def per_text(build: Callable[[], Callable[[bytes], tuple]], fields: dict[str, pa.DataType], ddl: str) -> Callable[..., Column]:
    """A column function that turns each text into a struct.

    ``build`` runs once for each task and returns the function from a text's UTF-8 bytes to the struct's values.
    Only the text goes to Python; a null text counts as an empty one. Texts are decoded one at a time, so a
    task holds one Arrow batch and one document's working arrays.
    """
    kind = pa.struct(list(fields.items()))

    @F.arrow_udf(returnType=ddl)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = build()
        for batch in batches:
            yield pa.array([measure(text.as_py() or b"") for text in batch], type=kind)

    return lambda column: run(F.col(column).cast("binary") if isinstance(column, str) else column.cast("binary"))


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def row_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    """A 64-bit key of id and text: rows that repeat both share it, rows that share only an id do not."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row key is not in ``rejected`` (column ``row_key__``), with their columns as they were.

    ``rejected`` grows with the documents, so it is never sent to all tasks; the texts are shuffled once.
    """
    return docs.withColumn(ROW_KEY, row_key()).join(rejected.select(ROW_KEY).hint("merge"), ROW_KEY, "left_anti").select(*docs.columns)


def written(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows below the shared checkpoint folder and read them back: computed once, safe from lost executors, of known size."""
    path = scratch_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
