"""Box-score metrics.

Each metric is an expression over columns of totals named after their stats, so the same definition
works for season, rolling-window and streaming aggregations. A null operand or a zero divisor
returns null.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Linear weights for the player efficiency rating (PER), by event type.
EFFICIENCY_WEIGHTS = {
    "fgm": 85.910,
    "stl": 53.897,
    "fg3m": 51.757,
    "ftm": 46.845,
    "blk": 39.190,
    "oreb": 39.190,
    "ast": 34.677,
    "dreb": 14.707,
    "pf": -17.174,
    "fta - ftm": -20.091,
    "fga - fgm": -39.190,
    "turnover": -53.897,
}

# The fraction of a possession that one free-throw attempt uses.
FREE_THROW_WEIGHT = 0.44

# Maps each per-game rate to its source stat column.
PER_GAME_COLUMNS = {
    "apg": "ast",
    "bpg": "blk",
    "mpg": "min",
    "ppg": "pts",
    "rpg": "reb",
    "spg": "stl",
    "tpg": "turnover",
    "pfpg": "pf",
    "fgmpg": "fgm",
    "fgapg": "fga",
    "fg3mpg": "fg3m",
    "fg3apg": "fg3a",
    "ftmpg": "ftm",
    "ftapg": "fta",
}

# Maps each shooting percentage to its (made, attempted) columns.
SHOOTING_PCT_COLUMNS = {
    "fg_pct": ("fgm", "fga"),
    "fg3_pct": ("fg3m", "fg3a"),
    "ft_pct": ("ftm", "fta"),
}


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning a double."""
    return F.expr(f"CAST({numerator} AS DOUBLE) / nullif({denominator}, 0)")


def efficiency_rating(
    weights: Mapping[str, float] = EFFICIENCY_WEIGHTS, denominator: str = "min"
) -> Column:
    """Compute weighted events per minute played, with no adjustment for pace or league."""
    return ratio(
        " + ".join(f"{weight}D * ({term})" for term, weight in weights.items()),
        denominator,
    )


def true_shooting_pct(standard: bool = False) -> Column:
    """Compute points per weighted shot attempt.

    The season tables double only field-goal attempts, which slightly inflates the result. The
    `standard` formula also doubles the weighted free-throw attempts.
    """
    weighted_fta = f"{FREE_THROW_WEIGHT}D * fta"
    return ratio(
        "pts",
        f"2 * (fga + {weighted_fta})" if standard else f"2 * fga + {weighted_fta}",
    )


def assist_turnover_ratio() -> Column:
    """Compute assists per turnover."""
    return ratio("ast", "turnover")


def effective_fg_pct() -> Column:
    """Compute field-goal percentage with each made three-pointer counted as 1.5 field goals."""
    return ratio("fgm + 0.5D * fg3m", "fga")


def player_measures() -> dict[str, Column]:
    """Return all player metrics keyed by name, computed from the stat totals and `gp` (games played)."""
    return {
        **{name: ratio(stat, "gp") for name, stat in PER_GAME_COLUMNS.items()},
        **{
            name: ratio(made, attempted)
            for name, (made, attempted) in SHOOTING_PCT_COLUMNS.items()
        },
        "per": efficiency_rating(),
        "ts": true_shooting_pct(),
        "ato": assist_turnover_ratio(),
        "efg": effective_fg_pct(),
    }


def game_winner(home: str, home_score: str, visitor: str, visitor_score: str) -> Column:
    """Return the home team if its score is strictly higher, otherwise the visitor (including ties and nulls)."""
    return F.when(F.col(home_score) > F.col(visitor_score), F.col(home)).otherwise(
        F.col(visitor)
    )
