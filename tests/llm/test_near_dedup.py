import random
from fractions import Fraction

import pytest

from hooplake.llm import lsh_forest
from hooplake.llm.crowds import hidden_links
from hooplake.llm.near_dedup import find_near_duplicates
from hooplake.llm.queries import near_duplicate_groups
from hooplake.llm.shingles import with_shingles
from hooplake.operators.components import connected_components
from hooplake.workspace import create_small_df
from tests.llm import plain
from tests.llm.corpora import collect_by_id, make_corpus, edited, prose

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def make_variants(n: int, edit_counts: range) -> list[str]:
    """Generate variants of a text, excluding the original. Only those with few or overlapping edits are near duplicates."""
    rng = random.Random(1)
    base_text = prose("crowd", 150)
    return [
        edited(
            base_text, *rng.sample(range(150), rng.choice(edit_counts)), tag=f"v{i}-"
        )
        for i in range(n)
    ]


def test_duplicate_groups_match_all_pairs_reference(spark, any_corpus):
    data_dir, texts = any_corpus
    assert collect_by_id(
        near_duplicate_groups(spark, data_dir), *RESULT_COLUMNS
    ) == plain.near_duplicates(texts)


def test_groups_threshold_ties_transitive_chains_and_dense_clusters(spark):
    words = prose("tie", 24).split()
    chain = prose("chain", 400).split()
    texts = [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    texts += [" ".join(chain[i : i + 104]) for i in range(0, 160, 8)] + make_variants(
        400, range(2, 4)
    )
    groups = collect_by_id(
        find_near_duplicates(make_corpus(spark, texts), threshold=0.85), *RESULT_COLUMNS
    )
    assert [groups[doc_id] for doc_id in range(3)] == [
        (20, 0, True),
        (17, 0, False),
        (16, 2, True),
    ]
    assert {groups[doc_id][1] for doc_id in range(3, 23)} == {3}
    assert groups == plain.near_duplicates(dict(enumerate(texts)))
    assert 20 < sum(not groups[doc_id][2] for doc_id in range(23, 423)) < 380


def test_small_tile_comparison_alone_finds_all_duplicates_in_dense_cluster(spark):
    texts = make_variants(150, range(1, 4))
    docs_df = make_corpus(spark, texts)
    assignments_df = lsh_forest.places(lsh_forest.sketches(docs_df, 5, 24))
    empty_components_df = create_small_df(spark, [], "node bigint, root bigint")
    edges_df = hidden_links(
        assignments_df,
        with_shingles(docs_df, 5),
        empty_components_df,
        Fraction(85, 100),
        tile_shingles=3000,
    )
    expected = {
        doc_id: root
        for doc_id, (_, root, is_kept) in plain.near_duplicates(
            dict(enumerate(texts))
        ).items()
        if not is_kept
    }
    assert dict(connected_components(edges_df, "doc_id", "other").collect()) == expected


def test_dense_cluster_has_bounded_candidates_and_pairs_every_variant_with_original(
    spark, setting
):
    docs_df = make_corpus(
        spark, [prose("crowd", 150), *make_variants(1500, range(2, 3))]
    )
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", 500):
        assignments_df = lsh_forest.places(lsh_forest.sketches(docs_df, 5, 24))
    assert (
        assignments_df.count()
        == assignments_df.select("doc_id", "region").distinct().count()
    )
    assert assignments_df.select("depth").distinct().count() > 5
    pairs = lsh_forest.generate_candidate_pairs(assignments_df)[0].collect()
    assert len(pairs) < 25 * 1500
    assert {doc_id for doc_id, other_id in pairs if other_id == 0} == set(
        range(1, 1501)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1])
def test_tree_count_meets_target_false_negative_rate(threshold):
    assert (1 - threshold**lsh_forest.ROOT_DEPTH) ** lsh_forest.required_tree_count(
        threshold, 1e-6
    ) <= 1e-6
