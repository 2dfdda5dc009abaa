"""Fetch sensor API responses on the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

from loamlake.schemas import TEXT, columns

# Takes a batch of requests, with at least `poll_id` and `request_id`, and returns the response bodies in order.
Transport = Callable[[pd.DataFrame], Sequence[str | None]]

# HTTP statuses that indicate a transient failure unrelated to the requested plant.
RETRY_STATUSES = frozenset({408, 429, 502, 503, 504})


def http_transport(
    url_template: str,
    timeout: float = 10.0,
    max_attempts: int = 3,
    backoff: float = 0.5,
    concurrency: int = 16,
) -> Transport:
    """Build a transport that GETs `url_template` for each `{plant_id}`, `concurrency` requests at a time per task.

    Non-retryable HTTP errors return their body as a normal response, since that is how the API reports an unknown ID.
    Connection errors and transient statuses are retried with exponential backoff and then fail the task, so an outage
    is never mistaken for the end of the ID range.
    """

    def get_once(url: str) -> bytes:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.read()
        except urllib.error.HTTPError as http_error:
            if http_error.code in RETRY_STATUSES:
                raise
            return http_error.read()

    def get_with_retries(plant_id: int) -> bytes:
        url = url_template.format(plant_id=plant_id)
        for attempt in range(max_attempts - 1):
            try:
                return get_once(url)
            except OSError:
                time.sleep(backoff * 2**attempt)
        return get_once(url)

    def fetch_batch(requests: pd.DataFrame) -> list[str]:
        with ThreadPoolExecutor(concurrency) as pool:
            return [
                body.decode(errors="replace")
                for body in pool.map(get_with_retries, requests["request_id"])
            ]

    return fetch_batch


def fetch(requests_df: DataFrame, transport: Transport) -> DataFrame:
    """Add each response as a `body` column. Every evaluation resends the requests, so write the result before use."""

    def add_response_bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                body=pd.Series(list(transport(batch)), index=batch.index, dtype=object)
            )

    return requests_df.mapInPandas(
        add_response_bodies, columns(requests_df.schema, body=TEXT)
    )
