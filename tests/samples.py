"""Builders for small test inputs. All names, IDs and stats are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hooplake.schemas import SUMMED_STATS
from hooplake.sources.inputs import INPUT_SCHEMAS

# A valid stat line: 22 points on 8 of 16 shots in 30 minutes.
GOOD_GAME_STATS = {
    "min": 30,
    "pts": 22,
    "fgm": 8,
    "fga": 16,
    "fg3m": 2,
    "fg3a": 5,
    "ftm": 4,
    "fta": 5,
    "oreb": 1,
    "dreb": 5,
    "reb": 6,
    "ast": 6,
    "stl": 2,
    "blk": 1,
    "turnover": 3,
    "pf": 2,
}
ZERO_STATS = dict.fromkeys(SUMMED_STATS, 0)


def day(n: int) -> date:
    return date(2024, 1, 1) + timedelta(days=n - 1)


def midnight(n: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=n - 1)


def line(player: int, game: int | None, load: int = 1, **overrides) -> dict:
    """Build a `stat_history` row, by default a valid stat line for team 1 in a home win over team 2."""
    return {
        **GOOD_GAME_STATS,
        "id": f"{game}0{player}",
        "player_id": str(player),
        "player_first_name": "Player",
        "player_last_name": str(player),
        "team_id": "1",
        "team_full_name": "Team 1",
        "team_full_name_current": "Team 1",
        "game_id": None if game is None else str(game),
        "game_date": "2023-11-01",
        "game_season": 2023,
        "game_status": "Final",
        **make_scoreline("1", 100, "2", 90),
        "ingestion_date": midnight(load),
        **overrides,
    }


def make_scoreline(
    home: str, home_score: int | None, visitor: str, visitor_score: int | None
) -> dict:
    return {
        "game_home_team_id": home,
        "game_home_team_score": home_score,
        "game_visitor_team_id": visitor,
        "game_visitor_team_score": visitor_score,
    }


def stat(
    id: int | None,
    player: int | None = 1,
    game: int = 1,
    season: int = 2023,
    **overrides,
) -> dict:
    """Build a stat record in the raw source format."""
    return {
        **GOOD_GAME_STATS,
        "id": id,
        "min": "30",
        "game": {
            "id": game,
            "season": season,
            "status": "Final",
            "home_team_id": 1,
            "home_team_score": 100,
            "visitor_team_id": 2,
            "visitor_team_score": 90,
        },
        "player": {"id": player, "first_name": "Player", "last_name": str(player)},
        "team": {"id": 1, "full_name": "Team 1"},
        **overrides,
    }


def listing(id: int | None, team: int | None = 1) -> dict:
    """Build a player record in the raw source format."""
    return {
        "id": id,
        "team": None if team is None else {"id": team, "full_name": f"Team {team}"},
    }


def make_snapshot(n: int, *records: dict) -> list[dict]:
    """Wrap records as `stat_records` or `player_records` rows for day `n`."""
    return [
        {"file_name": f"feed-{n}.json", "snapshot_date": day(n), "record": record}
        for record in records
    ]


def make_page_body(records: list, total_pages=1) -> str:
    return json.dumps({"data": records, "meta": {"total_pages": total_pages}})


def request_log(*requests: dict) -> list[dict]:
    """Build `api_pages` rows. Each argument overrides the defaults: a successful request for stats page 1 on day 1."""
    defaults = {
        "feed": "alpha",
        "endpoint": "stats",
        "season": 2023,
        "run_date": day(1),
        "run_no": 1,
        "page": 1,
    }
    return [
        {
            **defaults,
            "request_id": n,
            "requested_at": midnight(1) + timedelta(seconds=n),
            "http_status": 200,
            **request,
        }
        for n, request in enumerate(requests)
    ]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of input table `table_name`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def history(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_input_df(spark, "stat_history", list(rows))


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
