import pytest

from hooplake.operators.joins import enrich, join_groups
from hooplake.operators.quality import (
    DuplicateKeyError,
    find_duplicate_rows,
    find_null_rows,
    require_unique,
    summarize_uniqueness,
)
from hooplake.operators.shape import conform_schema, flatten_nested, union_batches
from hooplake.workspace import create_small_df
from tests.compare import rows


def test_flatten_expands_structs_recursively_and_preserves_arrays_and_maps(spark):
    nested_df = spark.sql(
        """SELECT named_struct('b', named_struct('c', 1), 'x.y', 2) AS a, array(struct(3)) AS xs, map('k', 4) AS m
           UNION ALL SELECT NULL, NULL, NULL"""
    )
    flat_df = flatten_nested(nested_df)
    assert flat_df.columns == ["a_b_c", "a_x.y", "xs", "m"]
    assert rows(flat_df) == [(1, 2, [(3,)], {"k": 4}), (None,) * 4]


def test_flatten_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten_nested(spark.sql("SELECT 1 AS a_b, named_struct('b', 2) AS a"))


def test_conform_schema_casts_in_place_and_preserves_unlisted_columns(spark):
    raw_df = create_small_df(
        spark, [(2**40, "x", 5)], "a bigint, other string, b bigint"
    )
    typed_df = conform_schema(raw_df, {"b": "string", "a": "int"})
    assert typed_df.dtypes == [("a", "int"), ("other", "string"), ("b", "string")]
    assert rows(typed_df) == [(None, "x", "5")]
    with pytest.raises(ValueError, match="missing columns: c"):
        conform_schema(raw_df, {"c": "int"})


def test_union_batches_matches_columns_and_struct_fields_by_name(spark):
    first = spark.sql("SELECT 1 AS id, named_struct('a', 1) AS game")
    second = spark.sql("SELECT named_struct('b', 3, 'a', 2) AS game, 2 AS id")
    assert rows(flatten_nested(union_batches([first, first, second]))) == [
        (2, 2, 3),
        (1, 1, None),
        (1, 1, None),
    ]


def test_enrich_deduplicates_dimension_and_drops_unmatched_keys_unless_left_join(spark):
    fact_df = create_small_df(spark, [(1,), (2,)], "k int")
    dimension_df = create_small_df(spark, [(1, "a"), (1, "a")], "k int, v string")
    assert rows(enrich(fact_df, dimension_df, ["k"])) == [(1, "a")]
    assert rows(enrich(fact_df, dimension_df, ["k"], "left")) == [(1, "a"), (2, None)]


def test_join_groups_is_null_safe(spark):
    left = create_small_df(spark, [(None, "l"), (1, "l")], "k int, a string")
    right = create_small_df(spark, [(None, "r"), (2, "r")], "k int, b string")
    assert set(rows(join_groups(left, right, ["k"], "full"))) == {
        (None, "l", "r"),
        (1, "l", None),
        (2, None, "r"),
    }


def test_quality_checks_treat_nulls_as_equal(spark):
    dirty_df = create_small_df(
        spark, [(1, "a"), (None, "a"), (None, "a")], "id int, v string"
    )
    assert rows(summarize_uniqueness(dirty_df, ["id"])) == [(3, 2, False)]
    assert rows(find_duplicate_rows(dirty_df)) == [(None, "a", 2)]
    assert find_null_rows(dirty_df, ["id", "v"]).count() == 2
    assert require_unique(dirty_df.distinct(), ["id"]).count() == 2
    with pytest.raises(DuplicateKeyError):
        require_unique(dirty_df, ["id"])
