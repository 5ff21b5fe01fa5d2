import random
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from hooplake.llm import sharding
from hooplake.llm.queries import balanced_shards
from hooplake.llm.sharding import (
    PrefixRange,
    assign_shards,
    find_minimax_cuts,
    write_shards,
)
from tests.llm import plain
from tests.llm.corpora import collect_by_id, make_corpus, prose


def check_shard_sizes(rows, texts) -> list[int]:
    """Assert that shards and slots follow digest order, then return each shard's size in bytes."""
    rows = sorted(
        rows, key=lambda row: (plain.sha256(texts[row.doc_id] or ""), row.doc_id)
    )
    assert len(rows) == len(texts)
    sizes = defaultdict(int)
    slots = defaultdict(list)
    shard_by_text = {}
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        assert shard_by_text.setdefault(texts[row.doc_id] or "", row.shard) == row.shard
    assert all(a.shard <= b.shard for a, b in pairwise(rows))
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    assert list(sizes) == list(range(len(sizes)))
    return list(sizes.values())


def count_required_shards(texts, overhead: int, capacity: int) -> float:
    size_by_digest = defaultdict(int)
    for text in texts.values():
        size_by_digest[plain.sha256(text or "")] += (
            len((text or "").encode()) + overhead
        )
    n_shards, remaining_bytes = 0, 0
    for _, size in sorted(size_by_digest.items()):
        if size > remaining_bytes:
            n_shards, remaining_bytes = n_shards + 1, capacity
        remaining_bytes -= size
    return n_shards if max(size_by_digest.values()) <= capacity else float("inf")


def test_minimizes_max_shard_size(spark, any_corpus):
    data_dir, texts = any_corpus
    rows = balanced_shards(spark, data_dir).collect()
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == {
        doc_id: (len((text or "").encode()) + 8, plain.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    }
    sizes = check_shard_sizes(rows, texts)
    assert len(sizes) == (24 if texts else 0)
    assert not texts or count_required_shards(texts, 8, max(sizes) - 1) > 24


@given(st.lists(st.integers(1, 40), min_size=1, max_size=9), st.integers(1, 5))
def test_minimax_cuts_match_brute_force_optimum(sizes, n_shards):
    offsets = [0, *accumulate(sizes)]

    def get_max_shard_size(cuts):
        return max(b - a for a, b in pairwise([0, *cuts, offsets[-1]]))

    cuts = find_minimax_cuts(
        [PrefixRange(str(n), size, 1) for n, size in enumerate(sizes)], n_shards
    )
    candidate_cuts = list(combinations(offsets[1:-1], min(n_shards, len(sizes)) - 1))
    assert tuple(cuts) in candidate_cuts
    assert get_max_shard_size(cuts) == min(map(get_max_shard_size, candidate_cuts))


def test_multilevel_prefix_refinement_finds_optimal_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "DIGITS_PER_STEP", 1)
    monkeypatch.setattr(sharding, "LEAF_GROUPS", 20)
    rng = random.Random(3)
    texts = {doc_id: prose(doc_id, rng.randint(1, 30)) for doc_id in range(3000)}
    sizes = check_shard_sizes(
        assign_shards(make_corpus(spark, texts), 5).collect(), texts
    )
    assert count_required_shards(texts, 0, max(sizes) - 1) > 5 == len(sizes)


def test_hot_key_gets_one_shard_numbered_across_tasks_and_others_stay_balanced(
    spark, setting
):
    texts = {
        doc_id: prose(doc_id if doc_id % 3 else "hot", 10) for doc_id in range(3000)
    }
    with setting("spark.sql.adaptive.coalescePartitions.enabled", False):
        sizes = sorted(
            check_shard_sizes(
                assign_shards(make_corpus(spark, texts), 12).collect(), texts
            )
        )
    assert sizes[-1] == 1000 * len(texts[0].encode())
    assert sizes[-2] < 1.15 * sum(sizes[:-1]) / 11


def test_written_shards_contain_all_documents(spark, tmp_path):
    texts = {doc_id: prose(doc_id, 10) for doc_id in range(20)}
    write_shards(make_corpus(spark, texts), str(tmp_path / "shards"), 3)
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert collect_by_id(spark.read.parquet(str(tmp_path / "shards")), "text") == {
        doc_id: (text,) for doc_id, text in texts.items()
    }
