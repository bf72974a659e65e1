"""Pulling the operational feeds over HTTP as a Spark data source.

``spark.read.format("airport_feed")`` fetches pages of one feed endpoint.
Each Spark partition owns a range of pages and fetches them on an executor,
so requests run in parallel across the cluster rather than from the driver.
Every page lands as one raw response row (the ``feed_responses`` shape): the
HTTP status and the body as text, whatever it holds, so failures stay
visible and :func:`tarmac.functions.payload.explode_payload` turns bodies
into records later.

Options:

- ``feed``: ``movements``, ``bookings`` or ``checkpoints``;
- ``url``: endpoint with a ``{page}`` placeholder;
- ``token``: bearer token sent in the ``Authorization`` header;
- ``timeout``: seconds per request (30 by default);
- ``retries``: extra attempts after a 429 or 5xx status or a network error;
- ``pages`` and ``pages_per_partition``: how many pages, and how they split.

A ``file://`` URL replays recorded responses: each page is a folder holding
one text file with a JSON envelope ``{"status": 200, "body": "..."}``.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import sys
import time
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = "response_id bigint, feed string, requested_at timestamp, http_status int, payload string"
RETRY_STATUSES = {429, 500, 502, 503, 504}

# Functions of this module run in Python workers; shipping them by value means
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


def fetch_page(url: str, token: str | None, timeout: float, retries: int) -> tuple[int, str | None, str | None]:
    """(status, body, feed) of one page, retrying throttled and failed requests with backoff.

    ``feed`` is only known for replayed pages whose envelope names it.
    """
    if url.startswith("file://"):
        return _replay(url[len("file://"):])
    attempt = 0
    while True:
        req = urllib.request.Request(url, headers={"Authorization": f"Bearer {token}"} if token else {})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return resp.status, body, None
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            status, body = 0, None
        if (status not in RETRY_STATUSES and status != 0) or attempt >= retries:
            return status, body, None
        attempt += 1
        time.sleep(min(2 ** attempt, 30))


def _replay(folder: str) -> tuple[int, str | None, str | None]:
    files = sorted(f for f in glob.glob(os.path.join(folder, "*")) if not os.path.basename(f).startswith((".", "_")))
    if not files:
        return 404, None, None
    with open(files[0], encoding="utf-8") as fh:
        envelope = json.loads(fh.readline())
    return int(envelope["status"]), envelope.get("body"), envelope.get("feed")


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.feed = options["feed"]
        self.url = options["url"]
        self.token = options.get("token")
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 0))
        self.pages = int(options.get("pages", 1))
        self.per_partition = max(1, int(options.get("pages_per_partition", 64)))
        self.first_page = int(options.get("first_page", 0))

    def partitions(self):
        start, stop = self.first_page, self.first_page + self.pages
        return [PageRange(p, min(p + self.per_partition, stop)) for p in range(start, stop, self.per_partition)]

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last):
            requested = dt.datetime.now(dt.timezone.utc)
            status, body, feed = fetch_page(self.url.format(page=page), self.token, self.timeout, self.retries)
            yield (page, feed or self.feed, requested, status, body)


class FeedSource(DataSource):
    """Raw pages of one HTTP feed endpoint."""

    @classmethod
    def name(cls) -> str:
        return "airport_feed"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return FeedReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.read.format("airport_feed")`` available in this session."""
    spark.dataSource.register(FeedSource)


def read_feed(spark, feed: str, url: str, pages: int, token: str | None = None, timeout: float = 30,
              retries: int = 0, pages_per_partition: int = 64, first_page: int = 0):
    """Fetch ``pages`` pages of one feed as raw response rows."""
    register(spark)
    return (
        spark.read.format("airport_feed")
        .option("feed", feed).option("url", url).option("token", token or "")
        .option("timeout", timeout).option("retries", retries).option("pages", pages)
        .option("pages_per_partition", pages_per_partition).option("first_page", first_page)
        .load()
    )


# Timeouts and retries of the three feeds.
FEED_SETTINGS = {
    "movements": {"timeout": 30, "retries": 3},
    "bookings": {"timeout": 30, "retries": 0},
    "checkpoints": {"timeout": 20, "retries": 0},
}
