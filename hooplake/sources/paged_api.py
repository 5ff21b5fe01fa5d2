"""Download paginated API endpoints on the executors under a shared rate limit.

Requests are distributed across a fixed number of tasks (lanes). Each lane throttles to its share of
the limit by waiting before every request, so lanes need no coordination and a retried task cannot burst.
"""

import math
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.documents import get_total_pages, parse_page_envelope
from hooplake.operators.joins import join_groups
from hooplake.operators.ranking import first_per_key
from hooplake.operators.shape import union_batches
from hooplake.workspace import materialize, create_small_df, materialize_as_parquet

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOWNLOAD_KEY = ("feed", "endpoint", "season", "run_date")
PAGE_KEY = (*DOWNLOAD_KEY, "page")


class PageResponse(NamedTuple):
    """Result of a page request. `http_status` is None if no response was received."""

    http_status: int | None
    error: str | None
    body: str | None


class FailedPageError(RuntimeError):
    """Raised when a page returns no usable records and `skip_failed` is False."""


def sleep_until(timestamp: float) -> float:
    """Sleep until the given epoch timestamp and return the current time."""
    time.sleep(max(0.0, timestamp - time.time()))
    return max(timestamp, time.time())


@dataclass(frozen=True)
class PageSource:
    """A source of page responses.

    `fetch` runs on the executors. It receives each request as a dict of `PAGE_KEY`, `per_page` and any
    columns added by `prepare`.
    """

    fetch: Callable[[dict], PageResponse]
    prepare: Callable[[DataFrame], DataFrame] = lambda requests: requests
    wait_until: Callable[[float], float] = sleep_until


def http_source(
    base_url: str, timeout: float = 30, open_url: Callable = urlopen
) -> PageSource:
    """Build a source for `<base_url>/<endpoint>?per_page=..&page=..&seasons[]=..`. `base_url` may contain `{feed}`."""

    def fetch(request: dict) -> PageResponse:
        query = {"per_page": request["per_page"], "page": request["page"]}
        if request["season"] is not None:
            query["seasons[]"] = request["season"]
        url = f"{base_url.format(feed=quote(request['feed'], safe=''))}/{request['endpoint']}?{urlencode(query)}"
        try:
            with open_url(url, timeout=timeout) as response:
                return PageResponse(response.status, None, response.read().decode())
        except HTTPError as exc:
            return PageResponse(exc.code, str(exc.reason), None)

    return PageSource(fetch)


def build_recorded_source(request_log: DataFrame) -> PageSource:
    """Build a source that replays each page's response from its latest run in a request log.

    Requests are timestamped without sleeping. The API returns page 1 for page 0, so either logged
    response can serve as the first page.
    """
    responses = request_log.withColumn("page", F.expr("IF(page = 0, 1, page)"))
    order_by = [
        F.desc_nulls_last("run_no"),
        parse_page_envelope().isNull().asc(),
        F.desc("request_id"),
    ]

    def attach_responses(requests: DataFrame) -> DataFrame:
        # The request row sorts last and is the fallback for a page with no recorded response.
        candidates = union_batches(
            [requests, join_groups(responses, requests, PAGE_KEY, "left_semi")]
        )
        return first_per_key(candidates, PAGE_KEY, order_by).select(
            *PAGE_KEY, *PageResponse._fields
        )

    return PageSource(
        fetch=lambda request: PageResponse(
            *(request[field] for field in PageResponse._fields)
        ),
        prepare=attach_responses,
        wait_until=lambda timestamp: timestamp,
    )


def plan_downloads(
    spark: SparkSession, feeds: Sequence[str], seasons: Sequence[int], run_date: date
) -> DataFrame:
    """Return the downloads for `run_date`: each feed's per-season stats and its player list."""
    endpoints = [*(("stats", season) for season in seasons), ("players", None)]
    rows = [
        (feed, endpoint, season, run_date)
        for feed in feeds
        for endpoint, season in endpoints
    ]
    return create_small_df(
        spark, rows, "feed string, endpoint string, season int, run_date date"
    )


def download(
    downloads: DataFrame,
    source: PageSource,
    *,
    per_page: int = 100,
    calls_per_minute: int = 60,
    lanes: int = 6,
    first_page: int = 1,
    patience: float = 600,
    max_pages: int = 1_000_000,
    skip_failed: bool = True,
    run_no: int = 1,
    not_before: float = 0.0,
) -> DataFrame:
    """Fetch every page of each download once and return the request/response log.

    `downloads` has the `DOWNLOAD_KEY` columns. Page numbers start at 1 in the log and at `first_page`
    in the source. Every valid page reports a total page count, and the largest is used. Until a total
    is known, pages are probed sequentially with exponential backoff capped at one minute. Totals above
    `max_pages` are ignored as invalid.
    A download with no total after `patience` seconds of backoff is abandoned, and all its rows have
    `download_failure` set to 'no_total' or 'impossible_total'. It does not block other downloads.

    Failed pages are logged without retrying, or raise FailedPageError if `skip_failed` is False. The log
    is checkpointed, so reading it does not repeat any requests.
    """
    lanes = min(lanes, calls_per_minute)
    request_interval = math.ceil(60_000 / (calls_per_minute // lanes)) / 1000
    logs: list[DataFrame] = []

    def fetch(
        request: dict, source_fetch: Callable[[dict], PageResponse] = source.fetch
    ) -> PageResponse:
        return source_fetch({**request, "page": request["page"] + first_page - 1})

    def fetch_pages(requests: DataFrame) -> DataFrame:
        nonlocal not_before
        fetch_partition = partial(
            _run_lane, fetch, source.wait_until, not_before, request_interval
        )
        prepared = source.prepare(requests).withColumn("per_page", F.lit(per_page))
        responses = (
            prepared.repartition(lanes)
            .mapInArrow(fetch_partition, _RESPONSE_SCHEMA)
            .withColumn("envelope", parse_page_envelope())
        )
        status_columns = {
            "announced": get_total_pages(F.col("envelope")),
            "failed": F.isnull("envelope"),
        }
        logs.append(
            log := materialize(responses.withColumns(status_columns).drop("envelope"))
        )
        first_failure_expr = f"min(struct({', '.join(PAGE_KEY)}, http_status, error)) FILTER (WHERE failed)"
        last_requested_at, failure = log.selectExpr(
            "max(asked_at)", first_failure_expr
        ).first()
        if failure and not skip_failed:
            raise FailedPageError(str(failure.asDict()))
        not_before = last_requested_at or not_before
        total_expr = f"int(IF(announced <= {max_pages}, greatest(announced, 0), NULL))"
        return log.selectExpr(*PAGE_KEY, total_expr, "announced")

    # Track per download: last requested `page`, accepted `total`, and largest reported total (`announced`).
    initial_columns = ["0 AS page", "int(NULL) AS total", "bigint(NULL) AS announced"]
    progress = downloads.selectExpr(*DOWNLOAD_KEY, *initial_columns).distinct()
    probing, backoff, total_backoff = True, request_interval, 0.0
    while True:
        end_page_expr = f"coalesce(total, page + {int(probing)})"
        pages_expr = f"explode(sequence(page + 1, {end_page_expr})) AS page"
        page_totals = fetch_pages(
            progress.filter(f"page < {end_page_expr}").selectExpr(
                *DOWNLOAD_KEY, pages_expr
            )
        )
        max_exprs = (F.max(name).alias(name) for name in ("page", "total", "announced"))
        progress = materialize_as_parquet(
            progress.union(page_totals).groupBy(*DOWNLOAD_KEY).agg(*max_exprs),
            "downloads",
        )
        num_missing_total, num_incomplete = progress.selectExpr(
            "count_if(total IS NULL)", "count_if(page < total)"
        ).first()
        probing = not num_incomplete
        if probing:
            if not num_missing_total or total_backoff >= patience:
                break
            not_before, total_backoff, backoff = (
                not_before + backoff,
                total_backoff + backoff,
                min(2 * backoff, 60),
            )

    reason_expr = "nvl2(announced, 'impossible_total', 'no_total') AS download_failure"
    failed_downloads = progress.filter("total IS NULL").selectExpr(
        *DOWNLOAD_KEY, reason_expr
    )
    return join_groups(
        union_batches(logs), failed_downloads, DOWNLOAD_KEY, "left"
    ).selectExpr(
        f"xxhash64({', '.join(PAGE_KEY)}, {run_no}) AS request_id",
        *DOWNLOAD_KEY,
        f"{run_no} AS run_no",
        "page",
        "timestampadd(MILLISECOND, bigint(asked_at * 1000 + 0.5), TIMESTAMP_NTZ '1970-01-01') AS requested_at",
        *PageResponse._fields,
        "download_failure",
    )


_RESPONSE_SCHEMA = """
    feed string, endpoint string, season int, run_date date, page int,
    asked_at double, http_status int, error string, body string"""


def _run_lane(
    fetch: Callable[[dict], PageResponse],
    wait_until: Callable[[float], float],
    not_before: float,
    request_interval: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    response_schema = pa.schema(
        {
            "asked_at": pa.float64(),
            "http_status": pa.int32(),
            "error": pa.string(),
            "body": pa.string(),
        }
    )
    requested_at = wait_until(not_before)
    for batch in batches:
        schema = pa.unify_schemas(
            [batch.select(list(PAGE_KEY)).schema, response_schema]
        )
        for request in batch.to_pylist():
            requested_at = wait_until(requested_at + request_interval)
            try:
                response = fetch(request)
            except (OSError, HTTPException, UnicodeError) as exc:
                response = PageResponse(None, str(exc), None)
            yield pa.RecordBatch.from_pylist(
                [{**request, "asked_at": requested_at, **response._asdict()}], schema
            )
