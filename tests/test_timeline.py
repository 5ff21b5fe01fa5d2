"""Compare the below-median player timeline with a DuckDB reference that recomputes the report after each load."""

import pytest

from hooplake.plans.reports.queries import below_median_timeline
from hooplake.statements import build_statement
from tests.compare import assert_same_rows, connect_duckdb, rows


def compute_expected_changes(data_dir):
    db = connect_duckdb(data_dir)
    db.execute("CREATE TABLE versions AS FROM stat_history")
    changes, prev_below_median = [], set()
    loads = db.execute(
        "SELECT ingestion_date, list(player_id) FROM versions GROUP BY 1 ORDER BY 1"
    ).fetchall()
    for as_of, loaded_player_ids in loads:
        db.execute(
            f"CREATE OR REPLACE VIEW stat_history AS FROM versions WHERE ingestion_date <= '{as_of}'"
        )
        query = f"SELECT game_season, player_id, per < median_per, median_per FROM ({build_statement('judged_players')})"
        players = db.execute(query).fetchall()
        medians = {season: median for season, *_, median in players}
        below_median = {
            (season, player) for season, player, is_below, _ in players if is_below
        }
        for season, player in below_median ^ prev_below_median:
            change = "entered" if (season, player) in below_median else "left"
            changes.append(
                (
                    as_of,
                    season,
                    player,
                    change,
                    medians.get(season),
                    player not in loaded_player_ids,
                )
            )
        prev_below_median = below_median
    return changes


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_timeline_matches_report_recomputed_per_load(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = compute_expected_changes(data_dir)
    assert {change for _, _, _, change, _, _ in expected} == {"entered", "left"}
    assert_same_rows(rows(below_median_timeline(spark, data_dir)), expected)
