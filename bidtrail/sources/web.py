"""Fetchers: functions that retrieve the pages for a DataFrame of requests.

A fetcher takes rows with a ``url`` and adds ``html``, ``http_status`` and ``fetched_at``. Failed
fetches are returned as ordinary rows, so one bad page never fails a task.
"""

import http.client
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bidtrail import __version__
from bidtrail.schemas import INT, STRING, TIMESTAMP_NTZ, columns

# Pickle this module by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetcher = Callable[[DataFrame], DataFrame]

USER_AGENT = f"bidtrail/{__version__}"
TIMEOUT_SECONDS = 30
# Columns that identify a site snapshot.
SNAPSHOT_KEY = ["crawler_id", "copied_at"]

_RESPONSE_SCHEMA = columns(html=STRING, http_status=INT, fetched_at=TIMESTAMP_NTZ)


def make_http_fetcher(
    max_connections: int = 8,
    timeout_seconds: float = TIMEOUT_SECONDS,
    open_url: Callable = urllib.request.urlopen,
) -> Fetcher:
    """Return a fetcher that makes up to ``max_connections`` concurrent requests from executors."""

    def fetch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for urls in batches:
            responses = [
                _fetch_url(url, timeout_seconds, open_url) for url in urls.to_pylist()
            ]
            yield pa.array(responses, to_arrow_type(_RESPONSE_SCHEMA))

    def fetch(requests: DataFrame) -> DataFrame:
        # Marked non-deterministic so that the optimiser never repeats a request.
        response = F.arrow_udf(fetch_batches, _RESPONSE_SCHEMA).asNondeterministic()(
            "url"
        )
        fetched_df = requests.repartition(max_connections, "url").withColumn(
            "response", response
        )
        return fetched_df.select(*requests.columns, "response.*")

    return fetch


def _fetch_url(url: str, timeout_seconds: float, open_url: Callable) -> tuple:
    request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
    try:
        try:
            response = open_url(request, timeout=timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            status = response.status
            html = _decode_body(
                response.read(), response.headers.get_content_charset("utf-8")
            )
    except (OSError, http.client.HTTPException):
        html = status = None
    return html, status, datetime.now(UTC).replace(tzinfo=None)


def _decode_body(body: bytes, charset: str) -> str:
    try:
        return body.decode(charset, errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


def make_snapshot_fetcher(site_pages: DataFrame, runs: DataFrame) -> Fetcher:
    """Return a fetcher that serves requests from site snapshots, stamped with the snapshot time.

    ``runs`` maps each run_id to its snapshot. URLs missing from the snapshot get a null response.
    """
    run_snapshots = runs.select("run_id", *SNAPSHOT_KEY)
    join_keys = [*SNAPSHOT_KEY, "url"]

    def fetch(requests: DataFrame) -> DataFrame:
        snapshot_requests = requests.drop("crawler_id").join(run_snapshots, "run_id")
        responses = site_pages.join(
            snapshot_requests, join_keys, "left_semi"
        ).dropDuplicates(join_keys)
        return snapshot_requests.join(responses, join_keys, "left").withColumnRenamed(
            "copied_at", "fetched_at"
        )

    return fetch
