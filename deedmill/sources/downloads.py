"""Fetch URLs over the network or replay recorded responses."""

import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, trim, xxhash64

from deedmill.functions.urls import extract_host
from deedmill.operators.joins import broadcast_or_salted_join
from deedmill.operators.ranking import latest
from deedmill.workspace import materialize

Client = Callable[[str], bytes]

PAUSE_SECONDS = 2
TIMEOUT_SECONDS = 60
URLS_PER_BATCH = 250

_FETCH_RESULT_SCHEMA = pa.schema(
    {"url": pa.string(), "content": pa.binary(), "failure": pa.string()}
)


class Downloader(Protocol):
    # Number of URLs to fetch before committing their files; None fetches all in one batch.
    urls_per_wave: int | None

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return each distinct `url` with its `content`, or an error message in `failure`."""


def http_get(url: str) -> bytes:
    """Download over HTTP or verified HTTPS. URLs are untrusted, so other schemes are rejected."""
    if not url.strip().lower().startswith(("http://", "https://")):
        raise ValueError(f"not a web address: {url!r}")
    with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
        return response.read()


@dataclass(frozen=True)
class LiveDownloader:
    """Downloads URLs with `client` across `connections` tasks, rate limited per host.

    URLs are partitioned by host. Each task waits `pause_seconds` between requests to the same host
    and can fetch from other hosts in between, so the limit holds regardless of parallelism.
    """

    client: Client = http_get
    connections: int = 8
    pause_seconds: float = PAUSE_SECONDS
    urls_per_wave: int = URLS_PER_BATCH

    def fetch(self, urls: DataFrame) -> DataFrame:
        client = self.client
        pause_seconds = self.pause_seconds

        def download_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            next_request_at = {}
            for batch in batches:
                for row in batch.to_pylist():
                    _wait_until(next_request_at.get(row["host"], 0))
                    result = _try_download(client, row["url"])
                    next_request_at[row["host"]] = time.monotonic() + pause_seconds
                    # One file per batch, so a task holds one download in memory at a time.
                    yield pa.RecordBatch.from_pylist([result], _FETCH_RESULT_SCHEMA)
            _wait_until(max(next_request_at.values(), default=0))

        return (
            urls.select("url", extract_host(trim("url")).alias("host"))
            .repartition(self.connections, "host")
            .sortWithinPartitions(xxhash64("url"))
            .mapInArrow(
                download_partition, "url string, content binary, failure string"
            )
        )


@dataclass(frozen=True)
class RecordedDownloader:
    """Replays each URL's latest successful response from a table with the `pdf_responses` schema."""

    responses: DataFrame
    urls_per_wave = None

    def fetch(self, urls: DataFrame) -> DataFrame:
        joined_df = materialize(
            urls.select("url").join(_latest_response_ids(self.responses), "url", "left")
        )
        unmatched_df = joined_df.filter("response_id IS NULL").select(
            "url", lit("no good response recorded").alias("failure")
        )
        contents_df = _look_up_contents(self.responses, joined_df.dropna())
        return contents_df.unionByName(unmatched_df, allowMissingColumns=True)


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with status 200 and non-empty content."""
    return responses.filter("status = 200 AND length(content) > 0")


def latest_downloads(responses: DataFrame) -> DataFrame:
    """Return each `url` with the `content` of its latest successful response."""
    return _look_up_contents(responses, materialize(_latest_response_ids(responses)))


def _latest_response_ids(responses: DataFrame) -> DataFrame:
    """Return each URL's latest successful `response_id`, keeping `content` out of the sort."""
    metadata_df = filter_successful_responses(responses).select(
        "url", "fetched_at", "response_id"
    )
    return latest(metadata_df, ["url"], ["fetched_at", "response_id"]).drop(
        "fetched_at"
    )


def _look_up_contents(responses: DataFrame, response_ids: DataFrame) -> DataFrame:
    join_keys_df = response_ids.select("response_id")
    matched_df = broadcast_or_salted_join(
        responses, join_keys_df, ["response_id"], "left_semi", spread_by="url"
    )
    return filter_successful_responses(matched_df).select("url", "content")


def _wait_until(deadline: float) -> None:
    time.sleep(max(deadline - time.monotonic(), 0))


def _try_download(client: Client, url: str) -> dict:
    try:
        content = client(url)
    except Exception as error:
        return {"url": url, "failure": f"{type(error).__name__}: {error}"}
    return (
        {"url": url, "content": content}
        if content
        else {"url": url, "failure": "empty reply"}
    )
