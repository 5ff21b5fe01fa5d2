"""Data-quality audits for stored stat lines and the season tables derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.clock import parse_date_prefix
from hooplake.operators.quality import count_distinct_with_null
from hooplake.plans.gold.games import join_sides_with_totals
from hooplake.plans.silver.versions import LINE_KEY, current_lines
from hooplake.schemas import SUMMED_STATS

# Conditions that make a stat line invalid. A comparison with null is not a violation.
VALIDATION_RULES = {
    "missing_key": "id IS NULL OR game_id IS NULL OR game_season IS NULL OR team_id IS NULL",
    "points": "pts != 2L * fgm + fg3m + ftm",
    "rebounds": "reb != bigint(oreb) + dreb",
    "shots": "fgm > fga OR fg3m > fg3a OR ftm > fta OR fg3m > fgm",
    "negative": f"least({', '.join(SUMMED_STATS)}) < 0",
}


def passes_validation() -> Column:
    """Return a predicate that is true when a stat line violates none of the `VALIDATION_RULES`."""
    return F.expr(
        " AND ".join(
            f"({condition}) IS NOT TRUE" for condition in VALIDATION_RULES.values()
        )
    )


def find_rule_violations(history: DataFrame) -> DataFrame:
    """Return one row per current stat line and violated rule."""
    violation_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in VALIDATION_RULES.items()
    )
    return current_lines(
        history.selectExpr(
            *LINE_KEY,
            "id",
            "ingestion_date",
            f"array_compact(array({violation_exprs})) AS broken",
        )
    ).selectExpr(*LINE_KEY, "id", "explode(broken) AS rule_name")


def find_score_mismatches(history: DataFrame) -> DataFrame:
    """Return the teams in decided games whose player points do not sum to the reported score."""
    return (
        join_sides_with_totals(history, ["pts"])
        .fillna({"n_lines": 0, "pts": 0})
        .selectExpr(
            "game_id",
            "side",
            "team_id",
            "game_season",
            "score AS reported_score",
            "n_lines",
            "pts AS line_points",
            "score - pts AS gap",
        )
        .filter("gap != 0")
    )


def summarize_ingestion_lag(history: DataFrame) -> DataFrame:
    """Count total and later-revised stat lines by season and ingestion lag (days from game to first load)."""
    lines = (
        history.filter("game_id IS NOT NULL")
        .withColumn("game_day", parse_date_prefix("game_date"))
        .groupBy(*LINE_KEY)
        .agg(
            F.expr(
                "min(struct(ingestion_date, id IS NULL AS lacks_id, id, game_season, game_day)) AS earliest"
            ),
            F.max("ingestion_date").alias("last_load"),
        )
    )
    return lines.groupBy(
        F.col("earliest.game_season").alias("game_season"),
        F.expr(
            "datediff(date(earliest.ingestion_date), earliest.game_day) AS lag_days"
        ),
    ).agg(
        F.count("*").alias("n_lines"),
        F.expr("count_if(last_load > earliest.ingestion_date) AS n_revised"),
    )


def find_duplicate_player_keys(player_stats: DataFrame) -> DataFrame:
    """Return player keys that have multiple rows because of a trade or a change in name spelling."""
    return (
        player_stats.groupBy("source_key")
        .agg(
            F.count("*").alias("n_rows"),
            count_distinct_with_null("team_full_name_current").alias("n_teams"),
            count_distinct_with_null("player").alias("n_names"),
            F.sum("gp").alias("gp"),
        )
        .filter("n_rows > 1")
    )
