import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hooplake.llm.passage_dedup import remove_repeated_passages
from hooplake.llm.queries import repeated_passages
from hooplake.llm.suffix_array import permuted_lcp, build_suffix_array
from tests.llm import plain
from tests.llm.corpora import collect_by_id, make_corpus, edited, prose


def assert_suffix_array_and_lcp(data: bytes):
    array = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(array)
    assert suffix_array.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    suffixes = [b"", *(data[i:] for i in suffix_array)]
    expected_lcp = [
        len(os.path.commonprefix(suffixes[rank : rank + 2]))
        for rank in range(len(data))
    ]
    assert permuted_lcp(array, suffix_array)[suffix_array].tolist() == expected_lcp


def run_passage_dedup(spark, texts, **options):
    result = collect_by_id(
        remove_repeated_passages(make_corpus(spark, texts), **options),
        "n_bytes",
        "spans",
        "kept",
    )
    return {
        doc_id: (size, list(map(tuple, spans)), bytes(retained))
        for doc_id, (size, spans, retained) in result.items()
    }


@settings(deadline=None)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([b"\0", b"ab", b"\xff"]), max_size=200).map(b"".join)
)
def test_induced_sorting_matches_naive_sort(data):
    assert_suffix_array_and_lcp(data)


@pytest.mark.parametrize("kind", ["prose", "binary", "run"])
def test_vectorized_induced_sorting_on_long_texts(kind):
    texts = {
        "prose": prose(1, 900) + prose(1, 200),
        "binary": "".join(random.Random(4).choices("ab", k=6000)),
        "run": "b" * 700 + "a" * 700,
    }
    assert_suffix_array_and_lcp(texts[kind].encode())


def test_passage_removal_matches_sliding_window_reference(spark, any_corpus):
    data_dir, texts = any_corpus
    assert collect_by_id(
        repeated_passages(spark, data_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (size, size - len(retained), len(spans), plain.sha256(retained))
        for doc_id, (size, spans, retained) in plain.repeated_passages(texts).items()
    }


def test_passage_removal_matches_hand_computed_examples(spark):
    texts = [
        "abcdefgh",
        "xbcdey",
        "xbcdy",
        "zzzzzz",
        "efghabcd",
        "ghxb",
        "éabcé",
        "èabcé",
    ]
    assert [
        (spans, retained)
        for _, (_, spans, retained) in sorted(
            run_passage_dedup(spark, texts, min_bytes=4).items()
        )
    ] == [
        ([], b"abcdefgh"),
        ([(1, 5)], b"xy"),
        ([(0, 4)], b"y"),
        ([(1, 6)], b"z"),
        ([(0, 8)], b""),
        ([], b"ghxb"),
        ([], "éabcé".encode()),
        ([(2, 7)], "è".encode()),
    ]


@pytest.mark.parametrize("min_bytes", [1, 12, 100])
def test_splitting_skewed_groups_into_single_windows_preserves_results(
    spark, min_bytes
):
    rng = random.Random(5)
    base_text = prose("base", 60)
    texts = [edited(base_text, rng.randrange(60), tag=str(n)) for n in range(40)]
    texts += [
        f"{prose(n % 25, 20)} {base_text[:90]} {prose(-n, 20)}" for n in range(40)
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(10)] + [
        "ab" * n for n in range(45, 60)
    ]
    expected = plain.repeated_passages(dict(enumerate(texts)), min_bytes)
    assert (
        run_passage_dedup(spark, texts, min_bytes=min_bytes, owner_passages=2)
        == expected
    )
