"""Casts that return null instead of failing, regardless of the session's ANSI setting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hooplake.functions.keys import quoted

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Optionally signed digits, with an optional fractional part and surrounding spaces.
PLAIN_NUMBER_PATTERN = r"^ *([+-]?[0-9]+)(?:\.[0-9]*)? *\z"


def lenient_cast(column_name: str, from_type: str, to_type: str) -> Column:
    """Cast a column to `to_type`, returning null for values that cannot be converted.

    String-to-integer casts truncate the fractional part: '12.7' becomes 12, but '34:12' becomes null.
    """
    sql_expr = quoted(column_name)
    if from_type == "string" and to_type in INTEGER_TYPES:
        sql_expr = (
            f"nullif(regexp_extract({sql_expr}, r'{PLAIN_NUMBER_PATTERN}', 1), '')"
        )
    return F.expr(f"try_cast({sql_expr} AS {to_type})")
