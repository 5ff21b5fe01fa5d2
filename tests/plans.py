"""Reading physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as printed:
        df.explain("formatted")
    return printed.getvalue()


def get_exchange_columns(plan: str, kind: str = "Exchange") -> list[set[str]]:
    """The names of the columns that each exchange of a `plan_text` moves."""
    inputs = re.findall(rf"\(\d+\) {kind}\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]
