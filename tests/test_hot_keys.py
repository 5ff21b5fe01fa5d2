from collections import Counter

import pytest
from pyspark.sql import functions as F

from hooplake.operators.components import connected_components
from hooplake.operators.skew import HotKeys
from hooplake.workspace import create_small_df


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third have key 0, some have a null key, and other keys appear at most twice."""
    return spark.range(600).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0L WHEN id % 7 > 0 THEN id div 2 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, tiny_tasks, how):
    lookup_df = create_small_df(
        spark,
        [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (-1, "e")],
        "key bigint, fact string",
    )
    salted_df = HotKeys.sampled(rows, ["key"]).join(rows, lookup_df, "id", how)
    unsalted_df = rows.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


def test_salted_join_spreads_hot_key_across_partitions(rows, tiny_tasks, setting):
    counts_df = rows.groupBy("key").count()
    with setting("spark.sql.adaptive.enabled", "false"):
        joined_df = HotKeys(counts_df, ["key"], "count").join(
            rows, counts_df.hint("merge"), "id"
        )
        partition_sizes = Counter(
            partition
            for key, partition in joined_df.select(
                "key", F.spark_partition_id()
            ).collect()
            if key == 0
        )
    assert partition_sizes.total() == 201 and max(partition_sizes.values()) < 70


def test_salted_join_preserves_rows_when_hot_keys_exceed_limit(
    rows, tiny_tasks, monkeypatch
):
    monkeypatch.setattr("hooplake.operators.skew.MAX_SALTED_KEYS", 2)
    rows = rows.withColumn("key", F.col("id") % 5)
    counts_df = rows.groupBy("key").count()
    assert sorted(
        row.id
        for row in HotKeys(counts_df, ["key"], "count")
        .join(rows, counts_df, "id")
        .collect()
    ) == [*range(600)]


def test_connected_components_handles_high_degree_nodes(spark, tiny_tasks):
    edges_df = spark.range(100).selectExpr("id AS a", "IF(id < 60, 30L, 99L) AS b")
    expected = {
        node: 0 if node < 60 else 60 for node in range(100) if node not in (0, 60)
    }
    assert (
        dict(connected_components(edges_df, "a", "b").select("node", "root").collect())
        == expected
    )
