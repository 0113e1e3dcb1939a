"""Polling the current-weather API from Spark tasks and archiving the responses.

Requests are rows (see `operators.locations.build_requests`). They are spread
over a bounded number of partitions, which bounds the number of concurrent
HTTP sessions, and each partition calls the transport for its rows inside
`mapInPandas`. Failures come back as rows (status NULL and an error text on
a timeout or connection failure), never as task failures.

A task retry would call the API again and could get a different answer, so
the caller writes the returned frame to the archive once and every later
step reads the archive, never this frame.

The transport is injected. It must be picklable and expose
`fetch(url) -> (status, body, error)`; it adds the API key itself, so keys
never appear in the request frame. `HttpTransport` is a plain standard-library
client with a timeout and bounded retries.
"""

from __future__ import annotations

import datetime as _dt
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteostar.functions.text import KEY_PARAM, mask_key
from meteostar.schemas import WEATHER_RESPONSES
from meteostar.sources.tables import materialize

# Default number of partitions, and so of concurrent HTTP sessions.
FETCH_PARTITIONS = 8


class Transport(Protocol):
    def fetch(self, url: str) -> tuple[int | None, str | None, str | None]:
        ...


class HttpTransport:
    """GET with a timeout and bounded retries on 429 and 5xx; adds the key to the URL."""

    def __init__(self, api_key: str, timeout: float = 10.0, retries: int = 2, backoff: float = 1.0):
        self.api_key = api_key
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def _with_key(self, url: str) -> str:
        sep = "&" if "?" in url else "?"
        return f"{url}{sep}{KEY_PARAM}={urllib.parse.quote_plus(self.api_key)}"

    def fetch(self, url: str) -> tuple[int | None, str | None, str | None]:
        attempt = 0
        while True:
            try:
                with urllib.request.urlopen(self._with_key(url), timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace"), None
            except urllib.error.HTTPError as err:
                body = err.read().decode("utf-8", errors="replace") if err.fp else None
                if err.code in (429, 500, 502, 503, 504) and attempt < self.retries:
                    attempt += 1
                    time.sleep(self.backoff * attempt)
                    continue
                return err.code, body, None
            except (urllib.error.URLError, TimeoutError, OSError) as err:
                if attempt < self.retries:
                    attempt += 1
                    time.sleep(self.backoff * attempt)
                    continue
                return None, None, f"{type(err).__name__}: {err}"


def _fetcher(transport: Transport, batch_id: str):
    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, errors, times = [], [], [], []
            for url in pdf["url"]:
                status, body, error = transport.fetch(url)
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
                times.append(pd.Timestamp(_dt.datetime.now(_dt.timezone.utc)))
            yield pd.DataFrame({
                "request_id": pdf["request_id"],
                "batch_id": batch_id,
                "location": pdf["location"],
                "url": pdf["url"],
                "status": pd.array(statuses, dtype="Int32"),
                "body": bodies,
                "error": errors,
                "fetched_at": pd.to_datetime(times, utc=True),
            })
    return fetch_partition


def _ship_by_value(*objects: object) -> None:
    """Let Python workers unpickle the fetch code without the package installed."""
    for obj in objects:
        name = obj if isinstance(obj, str) else type(obj).__module__
        module = sys.modules.get(name)
        if module is not None and name not in ("__main__", "builtins"):
            cloudpickle.register_pickle_by_value(module)


def poll_weather_api(requests: DataFrame, transport: Transport, batch_id: str,
                     partitions: int = FETCH_PARTITIONS) -> DataFrame:
    """Call the API once per request row; rows in the shape of `weather_responses`.

    request_id is a hash of (batch_id, location), so a rerun of a poll run
    names its requests the same way. The stored URL has its key masked. The
    answers are written once and read back, so using them never polls again.
    """
    _ship_by_value(__name__, transport)
    keyed = requests.select(
        F.xxhash64(F.lit(batch_id), F.col("location")).alias("request_id"), "location", "url"
    )
    fetched = keyed.repartition(partitions).mapInPandas(_fetcher(transport, batch_id), WEATHER_RESPONSES)
    return materialize(requests.sparkSession, fetched.withColumn("url", mask_key("url")), "poll")
