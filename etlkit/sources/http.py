"""HTTP requests issued from tasks, one per row of a request table.

Spark may retry or recompute a task, so only idempotent GET requests are
made, each with a timeout; concurrency is bounded by the number of
partitions. Responses are returned raw, with the time they were received,
so they can be stored before any parsing.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Fetch = Callable[[dict], tuple[int | None, str | None]]


def get_address(url: str, headers: Mapping[str, str] | None = None, timeout_s: float = 10.0
                ) -> tuple[int | None, str | None]:
    """Status and body of one GET request, for error answers too; (None, None) if no answer came."""
    request = urllib.request.Request(url, headers=dict(headers or {}), method="GET")
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


def url_get(url_template: str, headers: Mapping[str, str] | None = None,
            timeout_s: float = 10.0) -> Fetch:
    """A fetch function: GET ``url_template`` filled with the row's URL-encoded values.

    It returns (status, body), for error answers too, or (None, None) if no answer came.
    """
    def fetch(row: dict) -> tuple[int | None, str | None]:
        url = url_template.format(**{k: quote(str(v), safe="") for k, v in row.items()})
        return get_address(url, headers, timeout_s)
    return fetch


def paced(fetch: Fetch, per_second: float, key: str) -> Fetch:
    """``fetch``, waiting so that a task sends at most ``per_second`` requests per value of ``key``."""
    earliest: dict = {}

    def wait_and_fetch(row: dict) -> tuple[int | None, str | None]:
        start = max(time.monotonic(), earliest.get(row[key], 0.0))
        earliest[row[key]] = start + 1 / per_second
        time.sleep(max(0.0, start - time.monotonic()))
        return fetch(row)
    return wait_and_fetch


def http_fetch(requests: DataFrame, fetch: Fetch, partitions: int | None = None) -> DataFrame:
    """Add ``status``, ``body`` and ``fetched_at`` to every request row.

    ``fetch`` receives the row as a dict. ``partitions`` bounds how many
    requests run at once across the cluster.
    """
    if partitions:
        requests = requests.repartition(partitions)
    schema = (T.StructType(list(requests.schema.fields))
              .add("status", T.IntegerType()).add("body", T.StringType())
              .add("fetched_at", T.TimestampType()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for row in pdf.to_dict("records"):
                status, body = fetch(row)
                statuses.append(status)
                bodies.append(body)
                times.append(pd.Timestamp(dt.datetime.now(dt.timezone.utc)))
            out = pdf.copy()
            out["status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            out["fetched_at"] = times
            yield out

    return requests.mapInPandas(run, schema)
