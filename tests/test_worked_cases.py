"""Small test cases with hand-computed results, since a reference query could share the same logic errors."""

import pytest

from hooplake.catalog import all_queries
from tests.compare import assert_same_rows, rows
from tests.samples import (
    day,
    line,
    listing,
    midnight,
    make_page_body,
    request_log,
    make_scoreline,
    make_snapshot,
    stat,
    write_inputs,
)

VISITOR = {"team_id": "2", "team_full_name": "Team 2"}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: all_queries()[query_name](
        spark, write_inputs(tmp_path, **tables)
    )


def test_snapshot_diff_compares_with_previous_snapshot_of_same_season(run):
    records = [
        *make_snapshot(1, stat(1), stat(2), stat(3), stat(9, season=2022)),
        *make_snapshot(2, stat(1), stat(1), stat(2, min="030"), stat(4), stat(None)),
        *make_snapshot(3, stat(9, season=2022), stat(9, season=2022, pts=None)),
    ]
    assert rows(run("snapshot_diff", stat_records=records)) == [
        (2022, day(3), day(1), 9, "changed"),
        (2023, day(2), day(1), 2, "changed"),
        (2023, day(2), day(1), 3, "removed"),
        (2023, day(2), day(1), 4, "added"),
    ]


def test_correction_log_reports_changed_column_and_whether_game_was_final(run):
    versions = [
        line(1, 1, game_status="Halftime", pts=9),
        line(1, 1, load=2),
        line(1, 1, load=3, team_full_name="Renamed"),
        line(1, 1, load=4, ast=None, game_home_team_score=101),
    ]
    assert set(rows(run("stat_correction_log", stat_history=versions))) == {
        ("101", midnight(2), "pts", 9, 22, False),
        ("101", midnight(4), "ast", 6, None, True),
        ("101", midnight(4), "game_home_team_score", 100, 101, True),
    }


def test_lexicographically_larger_id_in_same_load_is_never_current(run):
    versions = [
        line(1, 1, id="5"),
        line(1, 1, load=3, id="9"),
        line(1, 1, load=3, id="10"),
    ]
    intervals_df = run("stat_version_intervals", stat_history=versions)
    assert rows(
        intervals_df, "version_no", "id", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "5", midnight(1), midnight(3), False),
        (2, "9", midnight(3), midnight(3), False),
        (3, "10", midnight(3), None, True),
    ]


def test_team_spell_spans_snapshot_gaps_and_rejoining_starts_new_spell(run):
    teams_by_day = {1: [1], 3: [2, 1], 4: [None], 5: [1]}
    records = [
        row
        for n, teams in teams_by_day.items()
        for row in make_snapshot(n, *(listing(7, team) for team in teams))
    ]
    assert set(
        rows(
            run(
                "player_team_spells",
                player_records=[*records, *make_snapshot(2, listing(None))],
            )
        )
    ) == {
        (7, 1, 1, day(1), day(3), False),
        (7, 2, None, day(4), day(4), False),
        (7, 3, 1, day(5), day(5), True),
    }


def test_cast_loss_audit_counts_lost_values_per_field(run):
    records = [
        stat(1, min=raw_minutes) for raw_minutes in ("34:12", "", " 7 ", "12.7", None)
    ]
    records[0] |= {"pts": 2**31, "fg_pct": 999.996}
    records[1] |= {"pts": 2**31 - 1, "fg_pct": 999.99}
    audit = {
        row[1]: row[2:]
        for row in rows(run("cast_loss_audit", stat_records=make_snapshot(1, *records)))
    }
    assert len(audit) == 19
    assert [audit[field] for field in ("min", "pts", "fg_pct", "ft_pct")] == [
        (4, 2, 0.5),
        (5, 1, 0.2),
        (2, 1, 0.5),
        (0, 0, None),
    ]


def test_reconciliation_lists_only_teams_whose_current_points_differ_from_score(run):
    lines = [
        line(1, 1, pts=5),
        line(1, 1, load=2, pts=60),
        line(2, 1, pts=40),
        line(1, 2, pts=103),
        line(3, 2, pts=90, **VISITOR),
        line(1, 3, game_status="Halftime"),
    ]
    assert rows(run("score_reconciliation", stat_history=lines)) == [
        ("1", "visitor", "2", 2023, 90, 0, 0, 90),
        ("2", "home", "1", 2023, 100, 1, 103, -3),
    ]


def test_arrival_lag_uses_first_version_of_stat_line(run):
    lines = [
        line(1, 1, game_date="2023-12-30T00:00:00.000Z"),
        line(1, 1, load=5, game_date="2023-01-01"),
        line(2, 1, game_date="2023-12-30"),
        line(1, 2, game_date="2024-01-02"),
        line(1, 3, game_date="soon"),
        line(1, None),
    ]
    profile_df = run("late_arrival_profile", stat_history=lines)
    assert rows(profile_df) == [(2023, -1, 1, 0), (2023, 2, 2, 1), (2023, None, 1, 0)]


def test_rollup_weights_team_games_equally(run):
    north, south = (
        {"team_conference": "East", "team_division": division}
        for division in ("North", "South")
    )
    lines = [
        line(1, 1, pts=4, **north),
        line(2, 1, pts=6, **north),
        line(1, 2, pts=20, **north),
        line(3, 1, pts=60, fgm=16, **south, **VISITOR),
        line(4, 3, pts=10, fgm=0, team_id="3"),
    ]
    columns = (
        "level",
        "team_conference",
        "team_division",
        "team_games",
        "ppg",
        "fg_pct",
    )
    assert set(rows(run("league_rollup", stat_history=lines), *columns)) == {
        ("division", "East", "North", 2, 15, 0.5),
        ("division", "East", "South", 1, 60, 1),
        ("division", None, None, 1, 10, 0),
        ("conference", "East", None, 3, 30, 0.625),
        ("conference", None, None, 1, 10, 0),
        ("league", None, None, 4, 25, 0.5),
    }


def test_teams_are_benchmarked_against_league_and_winners(run):
    gaps_df = run(
        "team_benchmark_gaps",
        stat_history=[line(1, 1, pts=30, blk=0), line(2, 1, pts=10, **VISITOR)],
    )
    assert gaps_df.count() == 32
    assert_same_rows(
        rows(gaps_df.filter("metric IN ('ppg', 'bpg', 'apg')").drop("game_season")),
        [
            ("Team 1", "ppg", 30.0, 1.5, 1.0, 1),
            ("Team 2", "ppg", 10.0, 0.5, 1 / 3, 2),
            ("Team 1", "bpg", 0.0, 0.0, None, 2),
            ("Team 2", "bpg", 1.0, 2.0, None, 1),
            ("Team 1", "apg", 6.0, 1.0, 1.0, 1),
            ("Team 2", "apg", 6.0, 1.0, 1.0, 1),
        ],
    )


def test_thresholds_are_one_standard_deviation_below_mean(run):
    playing_time = {1: (1, 20), 2: (3, 10), 3: (5, 30), 4: (9, 2)}
    lines = [
        line(player, game, min=minutes)
        for player, (games, minutes) in playing_time.items()
        for game in range(games)
    ]
    thresholds_df = run(
        "deviation_thresholds", stat_history=[*lines, line(1, 99, game_season=2022)]
    )
    assert_same_rows(
        rows(thresholds_df), [(2023, 3, 1.0, 10.0, 3, 1), (2022, 1, None, None, 0, 0)]
    )


def test_missing_pages_are_reported_as_ranges_even_for_huge_page_count(run):
    requests = request_log(
        *({"page": page, "body": make_page_body([], 7)} for page in (0, 2, 5, 5, 9)),
        {"page": 3, "http_status": 429},
        {"feed": "huge", "page": 2, "body": make_page_body([], 3_000_000_000)},
        {"feed": "whole", "body": make_page_body([])},
    )
    assert rows(
        run("missing_page_list", api_pages=requests), "feed", "first_page", "last_page"
    ) == [
        ("alpha", 3, 4),
        ("alpha", 6, 7),
        ("huge", 1, 1),
        ("huge", 3, 3_000_000_000),
    ]


def test_ratings_use_mean_possessions_of_games_with_stats_for_both_teams(run):
    lines = [
        line(1, 1, pts=110, fga=90, fta=25, oreb=10, turnover=13),
        line(2, 1, pts=95, fga=80, fta=0, oreb=4, turnover=20, **VISITOR),
        line(1, 2),
        line(1, 3, **make_scoreline("1", 90, "2", 90)),
        line(2, 3, **make_scoreline("1", 90, "2", 90), **VISITOR),
        line(1, 4),
        line(2, 4, fta=None, **VISITOR),
    ]
    ratings_df = run("team_possession_ratings", stat_history=lines)
    assert_same_rows(
        rows(ratings_df),
        [(2023, "1", 1, 100.0, 110.0, 95.0), (2023, "2", 1, 100.0, 95.0, 110.0)],
    )


def test_timeline_tracks_entries_and_exits_from_median_shifts_and_corrections(run):
    def make_season(player, steals, load):
        return [line(player, game, load, stl=steals) for game in range(5)]

    lines = [
        *make_season(1, 1, 1),
        *make_season(2, 2, 1),
        *make_season(3, 3, 1),
        *make_season(4, 4, 2),
    ]
    lines += [
        line(9, 1, load=3),
        line(4, 0, load=4, game_season=2022),
        line(1, 0, load=5, game_season=2022),
    ]
    assert rows(
        run("below_median_timeline", stat_history=lines),
        "as_of",
        "player_id",
        "change",
        "median_only",
    ) == [
        (midnight(1), "1", "entered", False),
        (midnight(2), "2", "entered", True),
        (midnight(4), "2", "left", True),
        (midnight(5), "1", "left", False),
        (midnight(5), "2", "entered", True),
    ]
