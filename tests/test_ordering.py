"""Compare the ordering operators with plain Python when large groups are split into slices."""

import statistics
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hooplake.operators.ordering import (
    filter_below_group_median,
    group_median,
    with_row_number,
    with_rank,
)
from hooplake.workspace import create_small_df
from tests.compare import assert_same_rows, rows

GROUPED_VALUES = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, None, "small"]),
        st.none() | st.integers(-9, 9),
    ),
    min_size=30,
    max_size=80,
)
ONE_TIED_GROUP = [("hot", 1)] * 20 + [("hot", 4)] * 20
few_examples = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_numbered_df(spark, pairs):
    return create_small_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, g string, v int"
    )


def values_by_group(pairs):
    groups = defaultdict(list)
    for group, value in pairs:
        if value is not None:
            groups[group].append(value)
    return groups


@few_examples
@given(GROUPED_VALUES)
def test_row_numbers_and_sliding_windows_are_correct_across_slices(
    spark, tiny_tasks, pairs
):
    def build_window_columns(window):
        return {
            "next": F.lead("n").over(window),
            "recent": F.sum("n").over(window.rowsBetween(-4, 0)),
        }

    expected = []
    for n, (group, _) in enumerate(pairs):
        row_ids = [m for m, (other, _) in enumerate(pairs) if other == group][::-1]
        idx = row_ids.index(n)
        expected.append(
            (
                n,
                idx + 1,
                [*row_ids, None][idx + 1],
                sum(row_ids[max(idx - 4, 0) : idx + 1]),
            )
        )
    result = with_row_number(
        make_numbered_df(spark, pairs),
        ["g"],
        [F.desc("n")],
        "position",
        build_window_columns,
        reach=4,
    )
    assert_same_rows(rows(result, "n", "position", "next", "recent"), expected)


@few_examples
@given(GROUPED_VALUES)
@example(ONE_TIED_GROUP)
def test_ranks_are_correct_across_slices(spark, tiny_tasks, pairs):
    groups = values_by_group(pairs)
    expected = [
        (
            n,
            (
                None
                if value is None
                else 1 + sum(other > value for other in groups[group])
            ),
        )
        for n, (group, value) in enumerate(pairs)
    ]
    assert_same_rows(
        rows(
            with_rank(
                make_numbered_df(spark, pairs), ["g"], "v", "rank", descending=True
            ),
            "n",
            "rank",
        ),
        expected,
    )


@few_examples
@given(GROUPED_VALUES)
@example(ONE_TIED_GROUP)
@example(ONE_TIED_GROUP[1:])
def test_medians_are_correct_across_slices(spark, tiny_tasks, pairs):
    expected = [
        (group, float(statistics.median(values)))
        for group, values in values_by_group(pairs).items()
    ]
    assert_same_rows(
        rows(group_median(make_numbered_df(spark, pairs), "v", ["g"])), expected
    )


@pytest.mark.parametrize(
    ("values", "below"), [([1, 2, 3, 10], [1, 2]), ([1, 2, 3, None], [1]), ([], [])]
)
def test_below_median_filter_excludes_the_median(spark, values, below):
    result = filter_below_group_median(
        make_numbered_df(spark, [(None, value) for value in values]), "v", ["g"]
    )
    assert rows(result, "v") == [(value,) for value in below]
