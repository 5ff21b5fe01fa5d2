from collections import Counter

import numpy as np
import pytest

from hooplake.llm.mixing import TemperedTarget, mix_to_targets, rake
from hooplake.llm.queries import MIX_BUDGET, MIX_TARGETS, source_mixture
from hooplake.operators.skew import MAX_GROUP_ROWS_KEY
from tests.llm import plain
from tests.llm.corpora import collect_by_id


def count_tokens_by(rows, dimension, weight_fn=lambda row: 1) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * weight_fn(row)
    return totals


def compute_shares(totals) -> dict:
    return {value: tokens / sum(totals.values()) for value, tokens in totals.items()}


@pytest.fixture
def profiles(spark):
    """Build document profiles skewed toward one source that is mostly in one language."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' WHEN id % 10 = 8 THEN 'spam' END AS source",
        "IF(id % 7 < IF(id % 10 < 6, 6, 3), 'en', 'de') AS lang",
        "id % 3 AS topic",
        "IF(id % 1000 = 0, NULL, 50 + id % 101) AS n_tokens",
        "'clash' AS probability",
    )


@pytest.mark.filterwarnings("ignore:the targets conflict")
def test_every_document_has_token_count_and_valid_probability(spark, any_corpus):
    data_dir, texts = any_corpus
    mixture = collect_by_id(source_mixture(spark, data_dir), "n_tokens", "probability")
    assert {doc_id: n for doc_id, (n, _) in mixture.items()} == {
        doc_id: len(plain.words(text)) for doc_id, text in texts.items()
    }
    assert all(0 <= probability <= 1 for _, probability in mixture.values())


def test_production_mixture_meets_all_tempered_targets(spark, medium_dir):
    rows = source_mixture(spark, medium_dir).collect()
    for dimension, target in MIX_TARGETS.items():
        available, expected = count_tokens_by(rows, dimension), count_tokens_by(
            rows, dimension, lambda row: row.probability
        )
        assert compute_shares(expected) == pytest.approx(
            compute_shares({v: n**target.exponent for v, n in available.items()}),
            abs=2e-3,
        )
        assert expected.total() == pytest.approx(MIX_BUDGET * available.total())


def test_sample_meets_explicit_targets_and_is_independent_of_partitioning(profiles):
    targets = {
        "source": {"web": 5, "books": 3, None: 2},
        "lang": {"en": 1, "de": 1},
        "topic": {0: 2, 1: 1, 2: 1},
    }
    rows = mix_to_targets(profiles, targets, budget=0.2).collect()
    for dimension, weights in targets.items():
        assert compute_shares(
            +count_tokens_by(rows, dimension, lambda row: row.probability)
        ) == pytest.approx(compute_shares(weights))
        assert compute_shares(
            +count_tokens_by(rows, dimension, lambda row: row.kept)
        ) == pytest.approx(compute_shares(weights), abs=0.02)
    assert sorted(
        mix_to_targets(profiles.repartition(3), targets, budget=0.2).collect()
    ) == sorted(rows)


@pytest.mark.parametrize("rows_per_task", [100_000, 500])
def test_long_tail_sources_get_individual_targets(spark, setting, rows_per_task):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id < 1000, 'hot', string(id)) AS source", "50 AS n_tokens"
    )
    with setting(MAX_GROUP_ROWS_KEY, rows_per_task):
        mixture = collect_by_id(
            mix_to_targets(docs_df, {"source": TemperedTarget(0.5)}, budget=0.6),
            "probability",
        )
    tail_rate = 0.6 * 3000 / (2000 + 1000**0.5)
    assert [mixture[doc_id][0] for doc_id in range(3000)] == pytest.approx(
        [tail_rate / 1000**0.5] * 1000 + [tail_rate] * 2000
    )


def test_distributed_raking_matches_in_memory_raking(spark, setting):
    docs_df = spark.range(600).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 300 THEN 'web' WHEN id < 306 THEN 'scarce' WHEN id < 420 THEN 'spam' END AS source",
        "nullif(id % 3, 0) AS topic",
        "50 + id % 3 AS n_tokens",
    )
    targets = {"source": {"web": 3, "scarce": 1, None: 2}, "topic": TemperedTarget(0.5)}
    in_memory = mix_to_targets(docs_df, targets, budget=0.3).orderBy("doc_id").collect()
    with setting(MAX_GROUP_ROWS_KEY, 3):
        distributed = (
            mix_to_targets(docs_df, targets, budget=0.3).orderBy("doc_id").collect()
        )
    assert [row.probability for row in distributed] == pytest.approx(
        [row.probability for row in in_memory]
    )
    assert [row.kept for row in distributed] == [row.kept for row in in_memory]
    assert (
        distributed[300].probability,
        distributed[400].probability,
    ) == pytest.approx((1, 0))


def test_raking_preserves_odds_ratio():
    sizes = np.array([40.0, 10, 10, 40])
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    a, b, c, d = sizes * rake(
        sizes, levels, [np.array([3.0, 1]), np.array([1.0, 1])], 20
    )
    assert (a + b, a + c, a + b + c + d, a * d / (b * c)) == pytest.approx(
        (15, 10, 20, 16)
    )


def test_raking_caps_rate_at_one_and_redistributes_shortfall():
    assert rake(
        np.array([5.0, 100, 100]), [np.arange(3)], [np.ones(3)], 105
    ) == pytest.approx([1, 0.5, 0.5])


def test_warns_on_conflicting_targets():
    with pytest.warns(UserWarning, match="conflict"):
        rake(
            np.array([50.0, 50]),
            [np.arange(2)] * 2,
            [np.array([9.0, 1]), np.array([1.0, 9])],
            20,
        )
