"""Jobs over partner HTTP responses: field extraction, JSON path checks, body and status checks."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.functions import payloads as P
from flowmetry.sources.tables import read_table

EXTRACT_PATH = "$.data.items[*].id"
CHECK_PATH, CHECK_EXPECTED = "$.data.status", "ready"
BODY_PATTERN, EXPECTED_STATUSES = "ready", [200]


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "http_responses")


def extract_response_fields(spark: SparkSession, tables_dir: str, path: str = EXTRACT_PATH) -> DataFrame:
    """Item ids of JSON responses; the text of other or unparsable bodies."""
    r = _responses(spark, tables_dir)
    out = r.select("request_id", P.extract_payload(F.col("content_type"), F.col("content"), path).alias("x"))
    return out.select("request_id", "x.parsed", "x.result")


def json_path_checks(spark: SparkSession, tables_dir: str, path: str = CHECK_PATH,
                     expected: object = CHECK_EXPECTED) -> DataFrame:
    """Whether a path in each response matches ``expected``, by default whether data.status is 'ready'.

    ``P.ANYTHING`` asks only whether the path finds anything; None expects a JSON null.
    """
    return _responses(spark, tables_dir).select(
        "request_id", P.json_path_matches(F.col("content"), path, expected).alias("matched"))


def response_checks(spark: SparkSession, tables_dir: str, pattern: str = BODY_PATTERN,
                    statuses: list[int] | None = None) -> DataFrame:
    """Body search for 'ready' and status membership in [200]."""
    return _responses(spark, tables_dir).select(
        "request_id", P.body_matches(F.col("content"), pattern).alias("body_match"),
        F.col("status_code").isin(statuses or EXPECTED_STATUSES).alias("status_ok"))


RESPONSE_CHECKS_SQL = f"""
SELECT request_id, coalesce(regexp_matches(content, '{BODY_PATTERN}'), false) AS body_match,
       status_code IN ({", ".join(map(str, EXPECTED_STATUSES))}) AS status_ok
FROM http_responses
"""


def payload_is_ready(content: pd.Series) -> pd.Series:
    """Example user predicate: the body is JSON whose data.status is 'ready' in any letter case."""
    import json

    def one(text):
        try:
            doc = json.loads(text)
        except (TypeError, ValueError):
            return False
        data = doc.get("data") if isinstance(doc, dict) else None
        status = data.get("status") if isinstance(data, dict) else None
        return isinstance(status, str) and status.lower() == "ready"

    return content.map(one).astype(bool)


def custom_check(responses: DataFrame, predicate: Callable[[pd.Series], pd.Series],
                 column: str = "content") -> DataFrame:
    """Apply a user-written predicate to every body in Arrow batches; one boolean per response."""
    check = F.pandas_udf(predicate, "boolean")
    return responses.select("request_id", F.coalesce(check(F.col(column)), F.lit(False)).alias("passed"))


def custom_payload_check(spark: SparkSession, tables_dir: str,
                         predicate: Callable[[pd.Series], pd.Series] = payload_is_ready) -> DataFrame:
    """Run a user predicate over every response body (by default: data.status is ready)."""
    return custom_check(_responses(spark, tables_dir), predicate)
