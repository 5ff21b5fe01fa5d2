"""Schemas for the source records and the history table.

A *line* (stat line) is one player's stats in one game. A *version* is a line as of a given load.
"""

from collections.abc import Mapping

COUNTING_STATS = (
    "ast",
    "blk",
    "dreb",
    "oreb",
    "reb",
    "stl",
    "pf",
    "pts",
    "turnover",
    "fga",
    "fgm",
    "fg3a",
    "fg3m",
    "fta",
    "ftm",
)
SUMMED_STATS = ("min", *COUNTING_STATS)
PERCENTAGES = ("fg_pct", "fg3_pct", "ft_pct")

TEAM_SCHEMA = """struct<
    id: bigint, abbreviation: string, city: string, conference: string, division: string,
    full_name: string, name: string>"""

STAT_RECORD_SCHEMA = f"""struct<
    id: bigint, min: string,
    ast: bigint, blk: bigint, dreb: bigint, oreb: bigint, reb: bigint, stl: bigint,
    pf: bigint, pts: bigint, turnover: bigint,
    fga: bigint, fgm: bigint, fg_pct: double,
    fg3a: bigint, fg3m: bigint, fg3_pct: double,
    fta: bigint, ftm: bigint, ft_pct: double,
    game: struct<
        id: bigint, date: string, season: bigint, period: bigint, postseason: boolean,
        status: string, time: string, home_team_id: bigint, home_team_score: bigint,
        visitor_team_id: bigint, visitor_team_score: bigint>,
    player: struct<
        id: bigint, first_name: string, last_name: string, position: string, team_id: bigint,
        height_feet: bigint, height_inches: bigint, weight_pounds: bigint>,
    team: {TEAM_SCHEMA}>"""

PLAYER_RECORD_SCHEMA = f"""struct<
    id: bigint, first_name: string, last_name: string, position: string,
    height_feet: bigint, height_inches: bigint, weight_pounds: bigint,
    team: {TEAM_SCHEMA}>"""

RECORD_SCHEMAS = {"stats": STAT_RECORD_SCHEMA, "players": PLAYER_RECORD_SCHEMA}

# The value columns of a version. Row hashes are computed in this column order, so changing it makes
# every stored version look new.
VALUE_COLUMNS = {
    "ast": "int",
    "blk": "int",
    "dreb": "int",
    "fg3_pct": "decimal(5,2)",
    "fg3a": "int",
    "fg3m": "int",
    "fg_pct": "decimal(5,2)",
    "fga": "int",
    "fgm": "int",
    "ft_pct": "decimal(5,2)",
    "fta": "int",
    "ftm": "int",
    "id": "string",
    "min": "int",
    "oreb": "int",
    "pf": "int",
    "pts": "int",
    "reb": "int",
    "stl": "int",
    "turnover": "int",
    "team_abbreviation": "string",
    "team_city": "string",
    "team_conference": "string",
    "team_division": "string",
    "team_full_name": "string",
    "team_id": "string",
    "team_name": "string",
    "player_first_name": "string",
    "player_id": "string",
    "player_last_name": "string",
    "game_date": "string",
    "game_home_team_id": "string",
    "game_home_team_score": "int",
    "game_id": "string",
    "game_period": "int",
    "game_postseason": "boolean",
    "game_season": "int",
    "game_status": "string",
    "game_time": "string",
    "game_visitor_team_id": "string",
    "game_visitor_team_score": "int",
    "team_full_name_current": "string",
}

HISTORY_COLUMNS = {
    **VALUE_COLUMNS,
    "source_key": "string",
    "ingestion_date": "timestamp_ntz",
    "hashed": "string",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string."""
    return ", ".join(f"{name} {type_}" for name, type_ in columns.items())
