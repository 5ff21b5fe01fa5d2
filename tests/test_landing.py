"""Tests for the daily landing file load. The malformed files are synthetic test data."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hooplake.operators.shape import field_paths
from hooplake.plans.bronze.files import scan_pending
from hooplake.plans.silver.batch import with_key_and_hash
from hooplake.plans.silver.extras import format_extras
from hooplake.plans.silver.files import load_landed_files
from hooplake.plans.silver.history import get_history_table
from hooplake.plans.silver.queries import silver_load_open_schema
from hooplake.schemas import STAT_RECORD_SCHEMA
from hooplake.sources import landing as landing_module
from hooplake.sources.landing import LandingFolder, scan_json
from hooplake.sources.replay import restore_files
from tests.compare import connect_duckdb, rows, run_statement_to_pandas
from tests.samples import day, make_input_df, listing, midnight, stat


@pytest.fixture
def landing(spark, tmp_path):
    (tmp_path / "landing zone").mkdir()
    return LandingFolder(spark, str(tmp_path / "landing zone"))


@pytest.fixture
def history(spark, tmp_path):
    return get_history_table(spark, str(tmp_path / "history"))


def write_landing_files(landing, **files):
    for name, content in files.items():
        Path(landing.path, f"{name}.json").write_text(
            content if isinstance(content, str) else json.dumps(content)
        )


def names(landing, subfolder=""):
    return sorted(
        path.name for path in Path(landing.path, subfolder).glob("*") if path.is_file()
    )


def test_load_archives_processed_files_and_quarantines_malformed_files(
    landing, history
):
    write_landing_files(
        landing,
        season1=[stat(1)],
        season2='[{"id": 2',
        season3="",
        player=[listing(1)],
        teams=[],
    )
    load_landed_files(landing, history, day(1))
    assert rows(history.read(), "id", "ingestion_date") == [("1", midnight(1))]
    assert len(history.read().columns) == 45
    assert names(landing) == ["teams.json"]
    assert names(landing, "processed") == ["player.json", "season1.json"]
    assert names(landing, "unreadable") == ["season2.json", "season3.json"]

    assert load_landed_files(landing, history, day(2)) == []
    assert history.read().count() == 1


def test_load_handles_special_filenames_and_lists_ignored_files(landing, history):
    special_filenames = [
        "%41 [1]*season.json",
        ".season.json",
        "_a-season.json",
        "season-10:30.json",
        "season.json._COPYING_",
    ]
    for i, name in enumerate(special_filenames):
        Path(landing.path, name).write_text(json.dumps([stat(i, game=i)]))
    write_landing_files(landing, _player=[listing(1)], SEASON=[stat(9)])
    load_landed_files(landing, history, day(1))
    assert history.read().count() == len(special_filenames)
    assert names(landing, "processed") == sorted([*special_filenames, "_player.json"])
    assert rows(landing.listing()) == [("SEASON.json", "ignored")]


def test_scan_reads_only_files_for_requested_dataset(landing):
    write_landing_files(landing, season=[stat(1)], player=[listing(1)], empty_player="")
    assert rows(landing.contents(["players"]), "file_path") == [
        ("empty_player.json",),
        ("player.json",),
    ]


def test_adding_changing_or_removing_extra_field_creates_new_version(landing, history):
    game = {**stat(1)["game"], "venue": {"city name": "Zürich", "roof": None}}
    daily_records = [
        [stat(1), stat(2, note="a")],
        [
            {**stat(1), "game": game, "tags": [1, 2], "Z": True},
            stat(2, note="b", empty={}, nothing=None),
        ],
        [
            {"Z": True, "tags": [1, 2], **stat(1), "game": game},
            stat(2),
            stat(3, hashed="x", PTS=1),
        ],
        [stat(4, note="a"), stat(4, note="b", refused=1)],
    ]
    for day_number, records in enumerate(daily_records, start=1):
        write_landing_files(
            landing, season=records, player=[{**listing(1), "agent": "none"}]
        )
        load_landed_files(
            landing, history, day(day_number), zone="America/Edmonton", keep_extras=True
        )
    history_df = history.widened().read()
    assert set(
        rows(history_df.select("id", "ingestion_date", format_extras(history_df)))
    ) == {
        (record_id, midnight(day_number) - timedelta(hours=7), extras)
        for record_id, day_number, extras in [
            ("1", 1, None),
            ("2", 1, "note=a"),
            ("1", 2, "Z=true|game_venue_city name=Zürich|tags=[1,2]"),
            ("2", 2, "note=b"),
            ("2", 3, None),
            ("3", 3, "extra_PTS=1|extra_hashed=x"),
        ]
    }
    assert names(landing, "refused") == ["player.json", "season.json"]
    rehashed_df = with_key_and_hash(
        history_df.withColumnRenamed("hashed", "stored_hash")
    )
    assert rehashed_df.where(
        F.expr("hashed = stored_hash") != format_extras(history_df).isNull()
    ).isEmpty()


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_open_schema_load_reports_undeclared_leaf_fields(spark, request, folder):
    def flatten_extras(value, path=()):
        if isinstance(value, dict):
            return [
                leaf
                for key, child in value.items()
                for leaf in flatten_extras(child, (*path, key))
            ]
        serialized = (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
        return (
            []
            if value is None or path in declared_paths
            else [("_".join(path), serialized)]
        )

    data_dir = request.getfixturevalue(folder)
    declared_paths = set(
        field_paths(StructType.fromDDL(STAT_RECORD_SCHEMA), leaves_only=False)
    )
    readable_files = set(
        run_statement_to_pandas(data_dir, "landing_json_scan")["file_path"]
    )
    source_rows = {
        (
            str(record.get("id")),
            landed_at.date(),
            "|".join(map("=".join, sorted(flatten_extras(record)))) or None,
        )
        for path, landed_at, content in connect_duckdb(data_dir)
        .execute("FROM landing_files")
        .fetchall()
        if path in readable_files
        for record in json.loads(content)
    }
    stored_rows = silver_load_open_schema(spark, data_dir).collect()
    assert any(row.extras for row in stored_rows)
    assert {
        (str(row.id), row.ingestion_date.date() + timedelta(days=1), row.extras)
        for row in stored_rows
    } <= source_rows
    assert {row.id for row in stored_rows} <= set(
        run_statement_to_pandas(data_dir, "silver_load_files")["id"]
    )
    assert len({row.hashed for row in stored_rows}) == len(stored_rows)


def test_archiving_does_not_overwrite_existing_files(landing, history):
    for day_number in (1, 2):
        write_landing_files(landing, season=[stat(day_number)])
        load_landed_files(landing, history, day(day_number))
    assert names(landing, "processed") == ["season.json", "season.json.1"]
    assert not history.exists()


def test_retry_after_failure_between_write_and_archive_adds_no_duplicates(
    landing, history, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    write_landing_files(landing, season=[stat(1)], player=[listing(1)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LandingFolder, "move", raise_interrupted)
        load_landed_files(landing, history, day(1))
    load_landed_files(landing, history, day(2))
    assert rows(history.read(), "id", "ingestion_date") == [("1", midnight(1))]
    assert names(landing) == []


def test_rejected_load_stays_rejected_after_interrupted_file_move(
    landing, history, monkeypatch
):
    original_move_files = landing_module.move_files

    def move_one_then_fail(moves_df, folder):
        original_move_files(moves_df.where("file_path = 'season2.json'"), folder)
        raise InterruptedError

    write_landing_files(
        landing, season1=[stat(1)], season2=[stat(1, pts=9)], player=[listing(1)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(landing_module, "move_files", move_one_then_fail)
        load_landed_files(landing, history, day(1))
    load_landed_files(landing, history, day(1))
    assert not history.exists()
    assert names(landing, "refused") == ["player.json", "season1.json", "season2.json"]


def test_scan_records_unreadable_files_in_quarantine(spark, landing, tmp_path):
    write_landing_files(
        landing, season1=[stat(1)], season2=stat(2), season3="", season4=[], player="{"
    )
    assert rows(
        scan_pending(landing, "stats", str(tmp_path / "quarantine")), "record.id"
    ) == [(1,)]
    assert rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("season2.json",),
        ("season3.json",),
    ]


def test_scan_json_infers_merged_schema_for_files_with_schema_drift(spark, landing):
    write_landing_files(
        landing,
        a=[{"id": 1, "game": {"id": 7}}],
        b=[{"game": {"venue": "Hall"}, "id": 2}],
    )
    scanned_df = scan_json(spark, [f"{landing.path}/a.json", f"{landing.path}/b.json"])
    assert rows(scanned_df, "id", "game.id", "game.venue") == [
        (1, 7, None),
        (2, None, "Hall"),
    ]


def test_restore_files_prevents_path_traversal(spark, landing, tmp_path):
    restore_files(
        make_input_df(
            spark, "landing_files", [{"file_path": "../outside.json", "content": "[]"}]
        ),
        landing,
    )
    assert [path.relative_to(landing.path) for path in tmp_path.rglob("*.json")] == [
        Path("%../outside.json")
    ]
