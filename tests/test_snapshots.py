import json

import pytest

from hooplake.plans.bronze.snapshots import SnapshotStore
from tests.compare import list_data_files, rows
from tests.samples import day, make_input_df, make_page_body, request_log, stat


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path))


@pytest.fixture
def land(spark, store):
    return lambda *requests: store.land(
        make_input_df(spark, "api_pages", request_log(*requests))
    )


def test_snapshots_preserve_all_json_fields_and_partition_by_dataset_date_and_season(
    land, tmp_path
):
    record = stat(1, novel={"deep": [1, {"x": None}]}, note='é "quoted"\n')
    land({"body": make_page_body([record])})
    files = list_data_files(
        tmp_path / "stats" / f"snapshot_date={day(1)}" / "season=2023"
    )
    assert [
        json.loads(text) for file in files for text in file.read_text().splitlines()
    ] == [{"feed": "alpha", "record": record}]


def test_rerun_overwrites_only_its_own_snapshot(land, store, tmp_path):
    land(
        {"body": make_page_body([stat(1), stat(2)])},
        {"feed": "beta", "body": make_page_body([stat(3)])},
        {"season": None, "body": make_page_body([stat(4)])},
        {"run_date": day(2), "body": make_page_body([stat(5)])},
    )
    other_day_files = list_data_files(tmp_path / "stats" / f"snapshot_date={day(2)}")
    land({"run_no": 2, "body": make_page_body([stat(6)])})
    assert rows(store.read("stats"), "record.id") == [(3,), (4,), (5,), (6,)]
    assert (
        list_data_files(tmp_path / "stats" / f"snapshot_date={day(2)}")
        == other_day_files
    )


def test_rerun_with_only_failed_pages_leaves_empty_snapshot_and_one_log_entry(
    land, store
):
    first_run = {"body": make_page_body([stat(1)])}
    land(first_run)
    for _ in range(2):
        land(
            first_run,
            {"run_no": 2, "http_status": 500, "body": make_page_body([stat(2)])},
        )
        assert store.read("stats").isEmpty()
        assert rows(store.failed_pages.read(), "run_no", "reason") == [
            (2, "http_error")
        ]


def test_numeric_literals_round_trip_with_source_formatting(land, store, tmp_path):
    records = [
        '{"id":1,"min":12.50,"novel":[0.12345678901234567890123,-1E+2,7],"note":"\\"a\\":1.50, \\\\"}',
        '{"id":2,"min":12345678.5}',
    ]
    body = f'{{"data": [{", ".join(records)}], "meta": {{"took": 0.10}}}}'
    land({"body": body}, {"body": '{"data": [{"min": 01.5}]}'})
    stored_lines = [
        text
        for file in list_data_files(tmp_path / "stats")
        for text in file.read_text().splitlines()
    ]
    assert sorted(stored_lines) == [
        f'{{"feed":"alpha","record":{record}}}' for record in records
    ]
    assert rows(store.read("stats"), "record.min") == [("12.50",), ("12345678.5",)]
