"""Fetch a table of requests from HTTP endpoints and return a table of responses.

Requests are processed per partition in Arrow batches (``mapInPandas``) with
one transport per partition.  Connection errors and 500/502/503/504
responses are retried with a doubling delay, up to ``attempts`` tries; other
statuses are data, returned as they come.  The responses should be written
once and read back (see :func:`fetch_to_table`), because a retried Spark task
would otherwise repeat the requests of its partition.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

RETRY_STATUSES = {500, 502, 503, 504}
RESPONSE_SCHEMA = ("request_id bigint, endpoint string, method string, status_code int, content_type string, "
                   "content string, attempts int, error string")

Transport = Callable[[dict], tuple[int, str | None, str | None]]


class UrllibTransport:
    """Plain standard-library transport: (status, content type, body) for one request row."""

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def __call__(self, request: dict) -> tuple[int, str | None, str | None]:
        req = urllib.request.Request(self.base_url + request["endpoint"], method=request.get("method") or "GET")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.headers.get("Content-Type"), resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.headers.get("Content-Type"), err.read().decode("utf-8", "replace")


def call_with_retry(transport: Transport, request: dict, attempts: int = 3, base_delay: float = 1.0,
                    sleep: Callable[[float], None] = time.sleep) -> dict:
    """One request with retries on connection errors and retryable statuses."""
    status, ctype, body, error = None, None, None, None
    for attempt in range(1, attempts + 1):
        try:
            status, ctype, body = transport(request)
            error = None
            if status not in RETRY_STATUSES:
                break
        except (ConnectionError, TimeoutError, urllib.error.URLError) as exc:
            status, ctype, body, error = None, None, None, f"{type(exc).__name__}: {exc}"
        if attempt < attempts:
            sleep(base_delay * 2 ** (attempt - 1))
    return {"request_id": request["request_id"], "endpoint": request["endpoint"], "method": request.get("method"),
            "status_code": status, "content_type": ctype, "content": body, "attempts": attempt, "error": error}


def fetch(requests: DataFrame, transport_factory: Callable[[], Transport], attempts: int = 3,
          base_delay: float = 1.0) -> DataFrame:
    """Responses for a table of requests (request_id, endpoint, method, ...)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            rows = [call_with_retry(transport, rec, attempts, base_delay) for rec in pdf.to_dict("records")]
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in RESPONSE_SCHEMA.split(", ")])
            out["status_code"] = out["status_code"].astype("Int32")
            out["attempts"] = out["attempts"].astype("int32")
            yield out
    return requests.mapInPandas(run, RESPONSE_SCHEMA)


def fetch_to_table(requests: DataFrame, transport_factory: Callable[[], Transport], path: str,
                   attempts: int = 3, base_delay: float = 1.0) -> DataFrame:
    """Fetch once, write the responses, and return them read back."""
    fetch(requests, transport_factory, attempts, base_delay).write.mode("errorifexists").parquet(path)
    return requests.sparkSession.read.parquet(path)
