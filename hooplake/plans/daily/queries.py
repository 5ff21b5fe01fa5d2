"""The daily pipeline, run over the request log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hooplake.plans.daily.lake import Lake, refresh
from hooplake.plans.reports.queries import SEASON
from hooplake.sources.inputs import read_input
from hooplake.workspace import new_scratch_path


def daily_refresh_end_to_end(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Run the pipeline for every logged date, starting from empty storage, and return the below-median players."""
    root = new_scratch_path(spark, "lake")
    request_log = read_input(spark, data_dir, "api_pages")
    for (run_date,) in sorted(request_log.select("run_date").distinct().collect()):
        refresh(spark, root, run_date, request_log)
    return Lake(spark, root).watch_list(season)
