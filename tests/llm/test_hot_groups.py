"""Test the deduplication operators on skewed groups that are too large for one task. All texts are synthetic."""

from fractions import Fraction

import pytest

from hooplake.llm.exact_dedup import find_exact_duplicates
from hooplake.llm.line_dedup import drop_frequent_lines
from hooplake.llm.near_dedup import find_near_duplicates
from hooplake.llm.passage_dedup import remove_repeated_passages
from tests.llm import plain
from tests.llm.corpora import collect_by_id, make_corpus, edited, prose

pytestmark = pytest.mark.usefixtures("tiny_tasks")

DUPLICATES = [prose("copied", 60)] * 40
NEAR_DUPLICATES = [
    edited(prose("edited", 150), *range(n, 150, 150 // (1 + n % 4)), tag=f"v{n}-")
    for n in range(40)
]
TEXTS_WITH_FOOTER = [f"{prose(n, 60)}\n{prose('footer', 30)}" for n in range(40)]
TEXTS = dict(
    enumerate([*DUPLICATES, *NEAR_DUPLICATES, *TEXTS_WITH_FOOTER, *[None] * 20])
)


def test_exact_dedup_handles_skew(spark):
    groups = collect_by_id(
        find_exact_duplicates(make_corpus(spark, TEXTS), chunk_bytes=64),
        "keep_id",
        "group_size",
        "kept",
    )
    assert groups == {
        doc_id: expected[:3]
        for doc_id, expected in plain.exact_duplicates(TEXTS).items()
    }


def test_near_dedup_handles_skew(spark):
    groups = collect_by_id(
        find_near_duplicates(make_corpus(spark, TEXTS)),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert groups == plain.near_duplicates(TEXTS, Fraction(4, 5))


def test_line_dedup_handles_skew(spark):
    actual = collect_by_id(
        drop_frequent_lines(make_corpus(spark, TEXTS)), "n_lines", "n_dropped", "text"
    )
    assert actual == plain.without_frequent_lines(TEXTS)


def test_passage_dedup_handles_skew(spark):
    actual = collect_by_id(
        remove_repeated_passages(make_corpus(spark, TEXTS)), "n_bytes", "kept"
    )
    assert actual == {
        doc_id: (size, retained)
        for doc_id, (size, _, retained) in plain.repeated_passages(TEXTS).items()
    }
