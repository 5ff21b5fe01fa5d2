"""Test the season tables and reports against hand-calculated results."""

import pytest

from hooplake.functions.clock import ingestion_timestamp
from hooplake.plans.gold.games import compute_standings, get_top_teams
from hooplake.plans.gold.players import (
    PLAYER_COLUMNS,
    player_season_stats,
    compute_split_stats,
)
from hooplake.plans.gold.publish import (
    TRACKED_PLAYER_COLUMNS,
    publish,
    refresh_player_table,
    season_table,
)
from hooplake.plans.gold.teams import team_season_stats
from hooplake.plans.reports.players import (
    filter_active_players,
    build_selection_lists,
    inefficient_players,
    qualified,
)
from hooplake.plans.silver.versions import current_lines, find_affected_seasons
from hooplake.workspace import create_small_df
from tests.compare import assert_same_rows, list_data_files, rows
from tests.samples import ZERO_STATS, history, line, midnight, make_scoreline


def test_player_season_stats_with_one_played_and_one_zero_minute_game(spark):
    lines = history(spark, line(1, 1), line(1, 2, **ZERO_STATS))
    season = player_season_stats(lines).first().asDict()
    expected = {
        "gp": 2,
        "mpg": 15,
        "ppg": 11,
        "fg_pct": 0.5,
        "fg3_pct": 0.4,
        "ft_pct": 0.8,
    }
    expected |= {"ato": 2, "efg": 0.5625, "per": 916.295 / 30, "ts": 22 / 34.2}
    assert {name: season[name] for name in expected} == pytest.approx(expected)
    assert (season["player"], season["source_key"]) == ("Player 1", "1|2023")
    assert compute_split_stats(lines).first().ts_standard == pytest.approx(22 / 36.4)


def test_all_zero_season_has_zero_averages_and_null_ratios(spark):
    season = player_season_stats(history(spark, line(1, 1, **ZERO_STATS)))
    assert rows(season, "ppg", "fg_pct", "per", "ts", "ato", "efg") == [
        (0.0, *[None] * 5)
    ]


def test_game_with_null_stat_counts_in_player_average_but_not_team_average(spark):
    lines = history(spark, line(1, 1, ast=6), line(1, 2, ast=None))
    assert player_season_stats(lines).first().apg == 3
    assert team_season_stats(lines).first().apg == 6


def test_current_lines_keeps_entire_latest_row_and_breaks_ties_by_string_id(spark):
    versions = [
        line(1, 1),
        line(1, 1, load=2, id="9"),
        line(1, 1, load=2, id="10", pts=None),
        line(1, 1, load=2, id=None),
    ]
    assert rows(current_lines(history(spark, *versions)), "id", "pts") == [("10", None)]


def test_league_benchmark_is_weighted_by_games_played(spark):
    losing_team = {"team_id": "2", "team_full_name": "Team 2"}
    lines = history(
        spark, line(1, 1, pts=10), line(1, 2, pts=20), line(2, 1, pts=60, **losing_team)
    )
    assert dict(rows(team_season_stats(lines), "team_full_name", "ppg")) == {
        "Team 1": 15,
        "Team 2": 60,
        "League Overall": 30,
        "League Top 5": 15,
    }


def test_stale_scores_and_ties_count_for_top_teams_but_not_standings(spark):
    visiting_team = {"team_id": "2", "team_full_name": "Team 2"}
    lines = history(
        spark,
        line(1, 1, **make_scoreline("1", 50, "2", 60)),
        line(1, 1, load=2, **make_scoreline("1", 110, "2", 100)),
        line(2, 2, **make_scoreline("1", 100, "2", 100), **visiting_team),
    )
    assert rows(get_top_teams(lines), "team_id", "wins") == [("1", 1), ("2", 2)]
    assert rows(get_top_teams(current_lines(lines)), "team_id", "wins") == [
        ("1", 1),
        ("2", 1),
    ]
    assert rows(compute_standings(lines), "team_id", "wins", "losses", "place") == [
        ("1", 1, 0, 1),
        ("2", 0, 1, 2),
    ]


def test_top_teams_breaks_ties_by_string_id_and_ranks_renamed_team_twice(spark):
    def make_winning_line(game, team, name):
        return line(
            1,
            game,
            team_id=team,
            team_full_name=name,
            **make_scoreline(team, 2, "0", 1),
        )

    lines = history(
        spark,
        make_winning_line(1, "9", "Nine"),
        make_winning_line(2, "10", "Ten"),
        make_winning_line(3, "5", "Old"),
        make_winning_line(4, "5", "New"),
    )
    assert rows(get_top_teams(lines, n=3), "place", "team_full_name") == [
        (1, "New"),
        (2, "Old"),
        (3, "Ten"),
    ]


def test_active_threshold_is_exclusive_and_qualified_thresholds_are_inclusive(spark):
    stats = create_small_df(
        spark,
        [(1, 9, 2.0), (1, 5, 8.5), (1, 4, 30.0), (1, 9, None)],
        "game_season int, gp int, mpg double",
    )
    assert rows(filter_active_players(stats), "mpg") == [(8.5,), (30.0,)]
    assert rows(qualified(stats), "mpg") == [(8.5,)]


def test_median_is_league_wide_and_player_name_can_match_placeholder_option(spark):
    players = [
        ("Ours", "placeholder", 1.0),
        ("Ours", "Zed", 2.0),
        (None, "c", 3.0),
        *[("Theirs", "d", 9.0)] * 3,
    ]
    stats = create_small_df(
        spark,
        [(2023, str(n), 5, 10.0, *player) for n, player in enumerate(players)],
        """game_season int, player_id string, gp int, mpg double,
           team_full_name_current string, player string, per double""",
    )
    assert rows(inefficient_players(stats, 2023, "Ours"), "per", "median_per") == [
        (1.0, 6.0),
        (2.0, 6.0),
    ]
    assert rows(build_selection_lists(stats, 2023, "Ours")) == [
        ("player", 1, "Zed"),
        ("player", 2, "placeholder"),
        ("player", 3, "placeholder"),
        ("team", 1, "Ours"),
    ]


def test_partially_reloaded_trade_reports_duplicate_key_and_keeps_existing_row(
    spark, tmp_path, caplog
):
    table = season_table(spark, str(tmp_path / "players"), PLAYER_COLUMNS)
    before = [line(1, 1), line(2, 1)]
    after = [
        *before,
        line(1, 2, load=2, team_full_name_current="Team 2"),
        line(2, 2, load=2),
    ]
    assert publish(table, player_season_stats(history(spark, *before))).isEmpty()
    assert rows(publish(table, player_season_stats(history(spark, *after)))) == [
        ("1|2023", 2)
    ]
    assert rows(table.read(), "source_key", "gp") == [("1|2023", 1), ("2|2023", 2)]
    assert "1|2023" in caplog.text
    assert rows(spark.read.parquet(f"{table.path}_repeated_keys/*")) == [("1|2023", 2)]


def test_seasons_that_share_a_game_are_read_together(spark):
    moved_from_2023 = [line(1, 1), line(1, 1, load=2, game_season=2022)]
    moved_to_2023 = [line(1, 2, game_season=None), line(1, 2, load=3)]
    lines = history(
        spark, *moved_from_2023, *moved_to_2023, line(1, 3, game_season=2019)
    )
    affected, seasons_to_read = find_affected_seasons(
        lines, lines["ingestion_date"] == ingestion_timestamp(midnight(3))
    )
    assert affected == {(2023,), (None,)}
    assert seasons_to_read == affected | {(2022,)}


def test_incremental_refresh_matches_full_rebuild_and_writes_only_changed_seasons(
    spark, tmp_path
):
    table = season_table(spark, str(tmp_path / "players"), TRACKED_PLAYER_COLUMNS)
    before = [
        line(1, 1, game_season=2022),
        line(1, 2),
        line(2, 2, game_season=None),
        line(3, 2),
    ]
    refresh_player_table(table, history(spark, *before))
    old_season_files = list_data_files(f"{table.path}/game_season=2022")

    after = history(
        spark,
        *before,
        line(1, 2, load=2, oreb=2, dreb=4),
        line(2, 2, load=2),
        line(3, 2, load=2),
    )
    changes = refresh_player_table(table, after)
    assert rows(changes, "player_id", "change") == [
        ("1", "updated"),
        ("2", "added"),
        ("2", "removed"),
    ]
    assert_same_rows(
        rows(table.read(), *PLAYER_COLUMNS), rows(player_season_stats(after))
    )
    assert list_data_files(f"{table.path}/game_season=2022") == old_season_files

    files_before_rerun = list_data_files(table.path)
    assert refresh_player_table(table, after).isEmpty()
    assert list_data_files(table.path) == files_before_rerun
