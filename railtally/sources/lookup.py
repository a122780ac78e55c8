"""Batched calls to the station lookup service, made from the executors.

Each request row (``batch_id``, ``body``) is POSTed once; the replies come back
as a table (``batch_id``, ``status``, ``reply``, ``attempts``).  Concurrency is
bounded by the number of tasks (an explicit ``repartition``); every call has a
timeout; timeouts, 429 and 5xx are retried with exponential backoff and then
fail the job, so a failed batch never looks like ten unknown stations.  The
replies are materialized once, so later actions (counts, joins, two writes) do
not call the service again.  A task retried by Spark repeats its calls: delivery
is at least once and the endpoint must be idempotent, as a lookup is.

The transport is a parameter ``(url, body, headers, timeout) -> (status, text)``
so callers can adapt to how a service wants requests sent.
"""

from __future__ import annotations

import json
import socket
import time
import urllib.error
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame

from railtally.util import materialize, ship_package

Transport = Callable[[str, str, dict, float], tuple]

REPLY_SCHEMA = "batch_id bigint, status int, reply string, attempts int"

RETRYABLE_ERRORS = (TimeoutError, socket.timeout, urllib.error.URLError, ConnectionError)


class LookupFailed(RuntimeError):
    """A batch could not be answered by the service."""


def http_transport(url: str, body: str, headers: dict, timeout: float) -> tuple[int, str]:
    """POST ``body`` to ``url`` with the standard library; returns (status, text)."""
    request = urllib.request.Request(url, data=body.encode("utf-8"), headers=headers, method="POST")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def is_retryable(status: int) -> bool:
    return status == 429 or 500 <= status <= 599


def retry_after(text: str | None) -> float | None:
    """Seconds a rate-limited reply asks to wait (a JSON ``retryAfter`` number), if any."""
    try:
        value = json.loads(text).get("retryAfter") if text else None
    except (ValueError, AttributeError):
        return None
    return float(value) if isinstance(value, (int, float)) and value >= 0 else None


def call_with_retries(
    transport: Transport,
    url: str,
    body: str,
    headers: dict,
    timeout: float,
    max_attempts: int,
    backoff: float,
    sleep: Callable[[float], None] = time.sleep,
    max_wait: float = 30.0,
) -> tuple[int, str, int]:
    """One answered call: (status 200, text, attempts used); raises LookupFailed otherwise.

    Waits double from ``backoff`` between attempts, up to ``max_wait``; a 429 reply
    that names a ``retryAfter`` is waited for at least that long, however long it is.
    """
    last = "no attempt made"
    for attempt in range(max_attempts):
        wait = min(backoff * (2**attempt), max_wait)
        try:
            status, text = transport(url, body, headers, timeout)
        except RETRYABLE_ERRORS as err:
            last = "{}: {}".format(type(err).__name__, err)
        else:
            if status == 200:
                return status, text, attempt + 1
            if not is_retryable(status):
                raise LookupFailed("lookup of {} failed with HTTP {}".format(body[:200], status))
            last = "HTTP {}".format(status)
            asked = retry_after(text) if status == 429 else None
            if asked is not None:
                wait = max(wait, asked)
        if attempt + 1 < max_attempts:
            sleep(wait)
    raise LookupFailed(
        "lookup of {} failed after {} attempts, last: {}".format(body[:200], max_attempts, last)
    )


def request_headers(
    token: str | None = None, token_header: str = "Authorization", headers: dict | None = None
) -> dict:
    merged = {"Content-Type": "application/json", "Accept": "application/json"}
    merged.update(headers or {})
    if token:
        merged[token_header] = token
    return merged


def fetch_replies(
    requests: DataFrame,
    url: str,
    *,
    token: str | None = None,
    token_header: str = "Authorization",
    headers: dict | None = None,
    transport: Transport | None = None,
    concurrency: int = 8,
    timeout: float = 10.0,
    max_attempts: int = 4,
    backoff: float = 0.5,
    staging_path: str | None = None,
) -> DataFrame:
    """Call ``url`` once per request body and return the materialized replies."""
    if not url:
        raise ValueError("a lookup service URL is required")
    if concurrency < 1 or max_attempts < 1:
        raise ValueError("concurrency and max_attempts must be at least 1")
    spark = requests.sparkSession
    ship_package(spark)
    send = transport or http_transport
    sent_headers = request_headers(token, token_header, headers)

    def call_partition(batches):
        import pandas as pd

        for pdf in batches:
            answers = [
                call_with_retries(send, url, body, sent_headers, timeout, max_attempts, backoff)
                for body in pdf["body"]
            ]
            yield pd.DataFrame(
                {
                    "batch_id": pdf["batch_id"].astype("int64"),
                    "status": [a[0] for a in answers],
                    "reply": [a[1] for a in answers],
                    "attempts": [a[2] for a in answers],
                }
            )

    calls = requests.select("batch_id", "body").repartition(concurrency)
    return materialize(calls.mapInPandas(call_partition, REPLY_SCHEMA), staging_path)
