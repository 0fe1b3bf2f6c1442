"""Fetching request URLs on the executors and landing each reply.

Requests are spread over tasks by host and a salt, so one host never gets more than
``per_host`` concurrent fetchers while a host holding most requests is still split over
that many tasks. Each task calls a *transport* -- a function from a request row to
``(status, body, error)`` -- with bounded retries. The default transport uses HTTP; tests
and re-runs use :func:`replay_transport` over replies landed earlier. Fetching is a side
effect, so land the result (write it) before using it in more than one place.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.functions.urls import host

# Statuses worth retrying: throttling and server errors (and no reply at all).
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})

LANDED_SCHEMA = (
    "request_id BIGINT, url STRING, fetched_at TIMESTAMP, status INT, attempts INT, body STRING, error STRING"
)

Transport = Callable[[dict], tuple[int | None, str | None, str | None]]


def http_transport(timeout_s: float = 30.0, headers: dict[str, str] | None = None) -> Transport:
    """A transport doing one HTTP GET of ``row['url']``."""

    def get(row: dict):
        req = urllib.request.Request(row["url"], headers=headers or {})
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), f"HTTP {e.code} {e.reason}"
        except Exception as e:
            return None, None, str(e)

    return get


def replay_transport(row: dict):
    """A transport answering from a reply recorded in the request row itself.

    The row carries ``recorded_status``, ``recorded_body`` and ``recorded_error``.
    """
    return row.get("recorded_status"), row.get("recorded_body"), row.get("recorded_error")


def _fetch_one(row: dict, transport: Transport, max_attempts: int, backoff_s: float):
    attempts = 0
    status = body = error = None
    while attempts < max_attempts:
        attempts += 1
        status, body, error = transport(row)
        if status is not None and status not in RETRY_STATUSES:
            break
        if attempts < max_attempts and backoff_s > 0:
            time.sleep(backoff_s * 2 ** (attempts - 1))
    return status, body, error, attempts


def fetch(
    requests: DataFrame,
    transport: Transport | None = None,
    per_host: int = 4,
    max_attempts: int = 3,
    backoff_s: float = 0.5,
    clock: Callable[[], datetime] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch ``requests`` (``request_id``, ``url`` and any columns the transport reads).

    Returns one landed row per request: request_id, url, fetched_at, status, attempts, body,
    error. ``clock`` gives the landing time (default: now, UTC); a transport may instead
    return its own time in ``row['recorded_fetched_at']``. ``tasks`` fixes the number of
    fetching tasks (default: the cluster's default parallelism); it is set explicitly because
    request rows are small and adaptive execution would otherwise merge them into few tasks.
    """
    transport = transport or http_transport()
    now = clock or (lambda: datetime.now(timezone.utc))
    n = tasks or requests.sparkSession.sparkContext.defaultParallelism
    salted = requests.withColumn("_host", host(F.col("url"))).repartition(
        n, F.col("_host"), F.pmod(F.xxhash64("url"), F.lit(per_host))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                status, body, error, attempts = _fetch_one(row, transport, max_attempts, backoff_s)
                landed = row.get("recorded_fetched_at")
                out.append(
                    {
                        "request_id": row["request_id"],
                        "url": row["url"],
                        "fetched_at": landed if landed is not None else now(),
                        "status": status,
                        "attempts": attempts,
                        "body": body,
                        "error": error,
                    }
                )
            yield pd.DataFrame(out, columns=["request_id", "url", "fetched_at", "status", "attempts", "body", "error"])

    return salted.mapInPandas(run, LANDED_SCHEMA)
