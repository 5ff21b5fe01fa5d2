"""Tests for paginated API downloads. The URL and responses are mocked, so no network calls are made."""

import contextlib
import json
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from hooplake.plans.bronze.pages import summarize_completeness, plan_rerun
from hooplake.plans.bronze.queries import backfill_download, paged_api_download
from hooplake.sources.paged_api import (
    PageResponse,
    FailedPageError,
    PageSource,
    download,
    http_source,
    build_recorded_source,
    plan_downloads,
)
from tests.compare import connect_duckdb, rows, run_statement_to_pandas
from tests.samples import day, make_input_df, make_page_body, request_log


def replay_download(spark, *requests, **options):
    recorded_df = make_input_df(spark, "api_pages", request_log(*requests))
    return download(recorded_df, build_recorded_source(recorded_df), **options)


def assert_within_rate_limit(timestamps, calls, seconds):
    timestamps = sorted(timestamps)
    assert all(
        (later - earlier).total_seconds() >= seconds
        for earlier, later in zip(timestamps, timestamps[calls:])
    )


def test_http_download_requests_each_page_once_within_rate_limit(spark):
    def fake_open_url(url, timeout):
        parsed_url = urlsplit(url)
        page = int(parse_qs(parsed_url.query)["page"][0])
        if page == 2:
            raise HTTPError(url, 429, "too many requests", {}, None)
        if page == 3:
            raise TimeoutError("timed out")
        body = {
            "data": [{"url": url}],
            "meta": {"total_pages": 4 if parsed_url.path.endswith("stats") else 1},
        }
        return contextlib.nullcontext(
            SimpleNamespace(status=200, read=json.dumps(body).encode)
        )

    source = http_source("https://scores.invalid/{feed}", open_url=fake_open_url)
    log_df = download(
        plan_downloads(spark, ["a b"], [2023], day(1)),
        source,
        calls_per_minute=300,
        lanes=1,
    )
    assert set(rows(log_df, "endpoint", "page", "http_status", "error")) == {
        ("players", 1, 200, None),
        ("stats", 1, 200, None),
        ("stats", 2, 429, "too many requests"),
        ("stats", 3, None, "timed out"),
        ("stats", 4, 200, None),
    }
    last_page = json.loads(log_df.where("page = 4").first().body)
    assert last_page["data"] == [
        {
            "url": "https://scores.invalid/a%20b/stats?per_page=100&page=4&seasons%5B%5D=2023"
        }
    ]
    assert_within_rate_limit(
        [row.requested_at for row in log_df.collect()], calls=1, seconds=0.199
    )
    assert log_df.select("request_id").distinct().count() == log_df.count() == 5


@pytest.mark.parametrize("lanes", [6, 7])
def test_parallel_lanes_respect_shared_rate_limit_in_every_window(spark, lanes):
    pages = [
        {"page": page, "body": make_page_body([{"id": page}], 200)}
        for page in range(1, 201)
    ]
    log_df = replay_download(spark, *pages, lanes=lanes)
    timestamps = sorted(row.requested_at for row in log_df.collect())
    assert_within_rate_limit(timestamps, calls=60, seconds=60)
    assert (timestamps[-1] - timestamps[0]).total_seconds() < 260
    assert rows(
        summarize_completeness(log_df), "n_records", "n_ids", "is_complete"
    ) == [(200, 200, True)]


def test_download_skips_only_throttled_pages_and_reports_unavailable_source(spark):
    throttled_pages = [{"page": page, "http_status": 429} for page in (1, 2, 3)]
    successful_pages = [
        {"page": page, "body": make_page_body([{"id": page}], 10)}
        for page in range(4, 11)
    ]
    log_df = replay_download(
        spark,
        *throttled_pages,
        *successful_pages,
        {"feed": "down", "http_status": 502},
        patience=100,
    )
    assert rows(
        log_df.where("feed = 'alpha'"), "page", "http_status", "download_failure"
    ) == [(page, 429 if page < 4 else 200, None) for page in range(1, 11)]
    failed_requests = log_df.where("feed = 'down'").orderBy("page").collect()
    assert {row.download_failure for row in failed_requests} == {"no_total"}
    delays = [
        later.requested_at - earlier.requested_at
        for earlier, later in zip(failed_requests, failed_requests[1:])
    ]
    assert len(delays) == 5 and delays == sorted(set(delays))


def test_download_follows_growing_page_count_and_isolates_invalid_totals(spark):
    totals_by_feed = {
        "growing": [2, 4, 4, 4],
        "glitch": [3_000_000_000, 2],
        "absurd": [3_000_000_000],
    }
    pages = [
        {"feed": feed, "page": page, "body": make_page_body([], total)}
        for feed, reported_totals in totals_by_feed.items()
        for page, total in enumerate(reported_totals, start=1)
    ]
    successful_df = replay_download(spark, *pages, patience=1).where(
        "http_status = 200"
    )
    assert set(rows(successful_df.groupBy("feed", "download_failure").count())) == {
        ("growing", None, 4),
        ("glitch", None, 2),
        ("absurd", "impossible_total", 1),
    }


def test_download_supports_zero_based_pagination(spark):
    source = PageSource(
        lambda request: PageResponse(
            200, str(request["page"]), '{"data": [], "meta": {"total_pages": 2}}'
        )
    )
    log_df = download(
        plan_downloads(spark, ["a"], [], day(1)),
        source,
        calls_per_minute=60_000,
        first_page=0,
    )
    assert rows(log_df, "page", "error") == [(1, "0"), (2, "1")]
    assert rows(summarize_completeness(log_df), "is_complete") == [(True,)]


def test_backfill_fetches_all_successful_pages_from_latest_runs(spark, medium_dir):
    log_df = backfill_download(spark, medium_dir)
    cursor = connect_duckdb(medium_dir).execute(
        """SELECT feed, endpoint, season, greatest(page, 1) FROM backfill_pages
           QUALIFY run_no = max(run_no) OVER (PARTITION BY feed, endpoint, season) AND http_status < 400
               AND CASE WHEN json_valid(body) THEN json_type(body, 'data') = 'ARRAY' END"""
    )
    expected_pages = set(cursor.fetchall())
    assert len(expected_pages) > 50
    assert expected_pages <= set(
        rows(log_df.where("NOT skipped"), "feed", "endpoint", "season", "page")
    )
    assert_within_rate_limit(
        [row.requested_at for row in log_df.collect()], calls=60, seconds=60
    )


def test_backfill_schedules_evenly_spaced_requests_without_running_lanes(
    spark, medium_dir, monkeypatch
):
    monkeypatch.delattr("hooplake.sources.paged_api._run_lane")
    timestamps = sorted(
        row.requested_at for row in backfill_download(spark, medium_dir).collect()
    )
    assert {
        (later - earlier).total_seconds()
        for earlier, later in zip(timestamps, timestamps[1:])
    } == {1}


def test_plan_rerun_requests_same_pages_as_download(spark):
    totals_by_feed = {
        "growing": {0: 2, 2: 4, 4: 5, 7: 9},
        "shrinking": {1: 3, 2: 1},
        "empty": {1: 0, 2: 5},
        "glitch": {1: 3_000_000_000, 2: 3},
        "absurd": {1: 3_000_000_000},
        "just in time": {14: 16},
        "too late": {15: 16},
    }
    pages = [
        {"feed": feed, "page": page, "body": make_page_body([], total)}
        for feed, reported_totals in totals_by_feed.items()
        for page, total in reported_totals.items()
    ]
    pages.append({"feed": "shrinking", "page": 2, "run_no": 2, "http_status": 429})
    columns = ("feed", "page", "http_status", "download_failure")
    planned_df = plan_rerun(make_input_df(spark, "api_pages", request_log(*pages)))
    assert rows(planned_df, *columns) == rows(replay_download(spark, *pages), *columns)


def test_failed_page_raises_when_skip_failed_is_disabled(spark):
    with pytest.raises(FailedPageError, match="'page': 2"):
        replay_download(
            spark,
            {"body": make_page_body([], 2)},
            {"page": 2, "body": '{"data": ['},
            skip_failed=False,
        )


def test_replay_fetches_all_pages_of_complete_downloads(spark, medium_dir):
    log_pdf = paged_api_download(spark, medium_dir).toPandas()
    key_columns = ["feed", "endpoint", "season", "run_date"]
    assert not log_pdf.duplicated([*key_columns, "page"]).any()
    assert log_pdf["n_records"].max() == 100
    assert log_pdf["skipped"].any()
    assert_within_rate_limit(log_pdf["requested_at"], calls=60, seconds=60)

    complete_pdf = run_statement_to_pandas(medium_dir, "download_completeness").query(
        "is_complete and total_pages > 0"
    )
    page_counts = (
        log_pdf[~log_pdf["skipped"]]
        .astype({"run_date": "datetime64[us]"})
        .groupby(key_columns, dropna=False)
        .size()
    )
    merged_pdf = complete_pdf.merge(
        page_counts.rename("fetched").reset_index(), on=key_columns, how="left"
    )
    assert len(merged_pdf) > 10
    assert merged_pdf["fetched"].tolist() == merged_pdf["total_pages"].tolist()
