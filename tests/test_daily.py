"""Tests for the daily refresh and the CLI."""

import gzip
import json

import pyarrow.parquet as pq
import pytest

from hooplake import cli
from hooplake.cli import EXIT_LOAD_REJECTED, EXIT_PAGES_MISSING, main
from hooplake.plans.bronze.snapshots import SnapshotStore
from hooplake.plans.daily.lake import Lake, refresh
from hooplake.plans.daily.queries import daily_refresh_end_to_end
from hooplake.plans.gold.players import player_season_stats
from hooplake.plans.gold.teams import team_season_stats
from hooplake.plans.silver.batch import with_key_and_hash
from hooplake.sources.paged_api import PageResponse, PageSource
from hooplake.sources.table import Table
from hooplake.statements import build_statement
from tests.compare import assert_same_rows, connect_duckdb, rows
from tests.samples import (
    make_arrow_table,
    day,
    make_input_df,
    history,
    line,
    listing,
    make_page_body,
    request_log,
    make_scoreline,
    stat,
)


def compute_expected_daily_report(data_dir):
    db = connect_duckdb(data_dir)
    db.execute(
        f"CREATE TABLE versions AS FROM ({build_statement('first_seen_versions')}) WHERE origin = 'pages'"
    )
    for (run_date,) in db.execute(
        "SELECT DISTINCT run_date FROM api_pages ORDER BY 1"
    ).fetchall():
        db.execute(
            f"""CREATE OR REPLACE VIEW stat_history AS
                SELECT * EXCLUDE (origin, source_key, hashed) FROM versions WHERE ingestion_date <= '{run_date}'"""
        )
        for table, statement_name in (
            ("players", "gold_player_stats"),
            ("teams", "gold_team_stats"),
        ):
            db.execute(f"""CREATE OR REPLACE TABLE fresh AS
                        FROM ({build_statement(statement_name)}) QUALIFY count(*) OVER (PARTITION BY source_key) = 1;
                    CREATE TABLE IF NOT EXISTS {table} AS FROM fresh;
                    DELETE FROM {table} WHERE source_key IN (SELECT source_key FROM fresh);
                    INSERT INTO {table} FROM fresh""")
    team_ppg_sql = "SELECT ppg FROM teams WHERE game_season = 2023 AND team_full_name ="
    return db.execute(
        f"""SELECT team_full_name_current, player_id, player, per, mpg, median(per) OVER () AS median_per,
                   ({team_ppg_sql} team_full_name_current), ({team_ppg_sql} 'League Overall'), ({team_ppg_sql} 'League Top 5')
            FROM players
            WHERE game_season = 2023 AND gp >= 5 AND mpg >= 8.5
            QUALIFY per < median_per"""
    ).fetchall()


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_end_to_end_refresh_matches_daily_sql_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = compute_expected_daily_report(data_dir)
    assert expected
    assert_same_rows(rows(daily_refresh_end_to_end(spark, data_dir)), expected)


def make_daily_pages(day_number, *stats):
    return [
        {"run_date": day(day_number), "body": make_page_body(list(stats))},
        {
            "run_date": day(day_number),
            "endpoint": "players",
            "season": None,
            "body": make_page_body([listing(1)]),
        },
    ]


def test_refresh_can_be_retried_after_interruption_at_any_stage(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    log = make_input_df(
        spark,
        "api_pages",
        request_log(
            *make_daily_pages(1, stat(1)),
            *make_daily_pages(2, stat(1), stat(2, game=2, pts=2)),
        ),
    )
    refresh(spark, str(tmp_path), day(1), log)
    for stage in (
        (Lake, "load_snapshots"),
        (SnapshotStore, "archive"),
        (Table, "rewrite"),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(*stage, interrupt)
            refresh(spark, str(tmp_path), day(2), log if stage[0] is Lake else None)
    refresh(spark, str(tmp_path), day(2), log)

    lake = Lake(spark, str(tmp_path))
    assert rows(lake.history.read(), "id") == [("1",), ("2",)]
    assert rows(lake.player_stats.read(), "gp", "ppg") == [(2, 12.0)]
    assert rows(lake.team_stats.read(), "ppg") == [(12.0,)] * 3
    assert lake.snapshots.read("stats").isEmpty()
    assert list(
        (tmp_path / "bronze" / "processed").glob(
            "20240102-*/stats/*/season=2023/part-*"
        )
    )


def test_lake_compresses_snapshots_and_reads_uncompressed_ones(spark, tmp_path):
    records = [stat(n, novel=[n]) for n in range(100)]
    lake = Lake(spark, str(tmp_path))
    lake.snapshots.land(
        make_input_df(spark, "api_pages", request_log(*make_daily_pages(1, *records)))
    )
    (file,) = (tmp_path / "bronze" / "stats").rglob("part-*")
    decompressed = gzip.decompress(file.read_bytes())
    assert [
        json.loads(json_line)["record"] for json_line in decompressed.splitlines()
    ] == records
    assert 5 * file.stat().st_size < len(decompressed)
    SnapshotStore(spark, str(tmp_path / "bronze")).land(
        make_input_df(spark, "api_pages", request_log(*make_daily_pages(2, stat(1))))
    )
    assert lake.snapshots.read("stats").filter("record.pts = 22").count() == 101


def test_refresh_backfills_landed_but_unloaded_snapshots(spark, tmp_path):
    log = make_input_df(
        spark,
        "api_pages",
        request_log(
            *make_daily_pages(1, stat(1)), *make_daily_pages(2, stat(2, game=2))
        ),
    )
    Lake(spark, str(tmp_path)).snapshots.land(log.filter(f"run_date = '{day(1)}'"))
    assert [
        report.ingestion_date.day
        for report in refresh(spark, str(tmp_path), day(2), log)
    ] == [1, 2]


def test_publish_rebuilds_only_changed_seasons_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    def spy_player_season_stats(versions):
        seasons_read.append(
            {season for (season,) in rows(versions.select("game_season").distinct())}
        )
        return player_season_stats(versions)

    seasons_read = []
    lake = Lake(spark, str(tmp_path))
    monkeypatch.setattr(
        "hooplake.plans.daily.lake.player_season_stats", spy_player_season_stats
    )
    winners = [
        line(
            n,
            n,
            game_season=2019,
            pts=n,
            team_id=str(n),
            team_full_name=f"Team {n}",
            **make_scoreline(str(n), 9, "0", 1),
        )
        for n in range(1, 7)
    ]
    loads = [
        [
            *winners,
            line(9, 20, game_season=2021, **make_scoreline("8", 9, "0", 1)),
            line(1, 30),
        ],
        [line(1, 31, load=2, pts=1)],
        [],
        # With a second name, team 1 occupies two of the top five ranks for 2019.
        [line(1, 32, load=3, team_full_name="Renamed")],
        [line(1, 30, load=4, game_season=2022)],
    ]
    for load_rows in loads:
        lake.history.append(with_key_and_hash(history(spark, *load_rows)))
        lake.publish_season_tables()
    assert seasons_read == [{2019, 2021, 2023}, {2023}, {2023}, {2022, 2023}]
    assert_same_rows(
        rows(lake.player_stats.read()), rows(player_season_stats(lake.history.read()))
    )
    assert_same_rows(
        rows(lake.team_stats.read()), rows(team_season_stats(lake.history.read()))
    )
    assert not list(tmp_path.glob("gold/*_repeated_keys"))


def test_second_download_on_same_day_supersedes_first(spark, tmp_path, monkeypatch):
    def stub_http_source(**bodies):
        return lambda _url: PageSource(
            lambda request: PageResponse(200, None, bodies[request["endpoint"]])
        )

    root_args = ["--root", str(tmp_path)]
    download_args = [
        "download",
        *root_args,
        "--base-url",
        "unused",
        "--seasons",
        "2023",
        "--calls-per-minute",
        "60000",
    ]
    for points in (10, 12):
        bodies = {
            "stats": make_page_body([stat(1, pts=points)]),
            "players": make_page_body([listing(1)]),
        }
        monkeypatch.setattr(cli, "http_source", stub_http_source(**bodies))
        assert main(download_args, spark) == main(["refresh", *root_args], spark) == 0
    lake = Lake(spark, str(tmp_path))
    assert [
        points
        for _, points in rows(lake.history.read().select("ingestion_date", "pts"))
    ] == [10, 12]
    assert lake.history.read().select("ingestion_date").distinct().count() == 2
    assert rows(lake.player_stats.read(), "ppg") == [(12.0,)]

    monkeypatch.setattr(cli, "http_source", stub_http_source(stats="", players=""))
    assert main([*download_args, "--patience", "0.01"], spark) == EXIT_PAGES_MISSING


def test_cli_loads_files_and_writes_reports(spark, tmp_path):
    (tmp_path / "in").mkdir()
    records = [
        stat(10 * player + game, player, game, stl=player)
        for player in (1, 2)
        for game in range(5)
    ]
    (tmp_path / "in" / "season2023.json").write_text(json.dumps(records))
    (tmp_path / "in" / "player.json").write_text(json.dumps([listing(1), listing(2)]))
    root_args = ["--root", str(tmp_path / "lake")]
    landing_args = ["--landing", str(tmp_path / "in")]

    assert main(["watch", *root_args, *landing_args, "--once"], spark) == 0
    assert spark.read.parquet(str(tmp_path / "lake" / "raw" / "stats")).count() == 10
    assert main(["load-files", *root_args, *landing_args], spark) == 0
    assert main(["compact", *root_args], spark) == 0
    report_args = ["report", *root_args, "--season", "2023", "--team", "Team 1"]
    assert (
        main(
            [*report_args, "--player", "Player 2", "--out", str(tmp_path / "out")],
            spark,
        )
        == 0
    )
    report_tables = {
        path.name: pq.read_table(path) for path in (tmp_path / "out").iterdir()
    }
    assert {name: len(table) for name, table in report_tables.items()} == {
        "inefficient_players": 1,
        "roster": 2,
        "benchmarks": 3,
        "career": 1,
        "summary": 2,
        "correlation": 64,
        "qualified": 2,
        "team_choice": 1,
        "player_choice": 2,
    }
    assert report_tables["inefficient_players"]["player"].to_pylist() == ["Player 1"]


def test_rejected_load_sets_exit_code(spark, tmp_path):
    pq.write_table(
        make_arrow_table(
            "api_pages", request_log(*make_daily_pages(1, stat(1), stat(1, pts=0)))
        ),
        tmp_path / "log.parquet",
    )
    refresh_args = [
        "refresh",
        "--root",
        str(tmp_path),
        "--run-date",
        str(day(1)),
        "--request-log",
        str(tmp_path / "log.parquet"),
    ]
    assert main(refresh_args, spark) == EXIT_LOAD_REJECTED
    assert (tmp_path / "bronze" / "refused").exists()
    assert not (tmp_path / "silver").exists()
    assert not (tmp_path / "gold").exists()


def test_cli_runs_query_by_name(spark, small_dir, capsys):
    assert main(["query", "season_top_teams", "--data", small_dir], spark) == 0
    assert "team_full_name" in capsys.readouterr().out
