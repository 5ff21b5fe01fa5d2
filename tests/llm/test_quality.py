from itertools import pairwise, product

import numpy as np
import pytest

from hooplake.llm.crf import LinearChainCRF
from hooplake.llm.quality import assess_quality, train_line_model
from hooplake.llm.queries import quality_verdicts
from tests.llm import plain
from tests.llm.corpora import (
    collect_by_id,
    read_column_by_id,
    make_corpus,
    make_doc_attribute_df,
    prose,
)

BOUNDS = np.array([0, 1, 1, 7, 10])


@pytest.fixture(params=range(4))
def chains(request):
    rng = np.random.default_rng(request.param)
    return LinearChainCRF(rng.normal(size=3), 2 * rng.normal(size=(2, 2))), rng.normal(
        size=(10, 3)
    )


def score_all_label_sequences(model, features) -> dict:
    return {
        labels: features @ model.weights @ labels
        + sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(features))
    }


def test_viterbi_matches_brute_force(chains):
    model, features = chains
    chain_scores = [
        score_all_label_sequences(model, features[start:end])
        for start, end in pairwise(BOUNDS)
    ]
    assert model.viterbi(features, BOUNDS).tolist() == [
        label for scores in chain_scores for label in max(scores, key=scores.get)
    ]


def test_loss_matches_brute_force_and_gradient_matches_finite_differences(chains):
    model, features = chains
    labels = np.array([1, 0, 0, 1, 1, 0, 1, 0, 1, 1])
    loss, gradient = model.loss(features, BOUNDS, labels)
    chain_scores = {
        (start, end): score_all_label_sequences(model, features[start:end])
        for start, end in pairwise(BOUNDS)
    }
    assert loss == pytest.approx(
        sum(
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(labels[a:b])]
            for (a, b), scores in chain_scores.items()
        )
    )
    for step, derivative in zip(1e-6 * np.eye(7), gradient, strict=True):
        perturbed = LinearChainCRF(
            model.weights + step[:3], model.transitions + step[3:].reshape(2, 2)
        )
        assert (
            perturbed.loss(features, BOUNDS, labels)[0] - loss
        ) / 1e-6 == pytest.approx(derivative, abs=1e-4)


def test_counts_and_base_rules_match_reference(spark, any_corpus):
    data_dir, texts = any_corpus
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = collect_by_id(
        quality_verdicts(spark, data_dir), *count_columns, "base_failed", "kept"
    )
    assert {
        doc_id: row[:5] for doc_id, row in verdicts.items()
    } == plain.compute_quality_counts(texts)
    for n_words, *_, n_repeat_words, base_failed, kept in verdicts.values():
        assert base_failed == (n_words < 10 or 100 * n_repeat_words > 20 * n_words)
        assert not (base_failed and kept)


def test_verdicts_agree_with_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    verdicts = collect_by_id(
        quality_verdicts(spark, data_dir).filter("NOT base_failed"), "kept"
    )
    labels = read_column_by_id(data_dir, "labels", "quality")
    held_out_ids = [
        doc_id
        for doc_id in labels
        if doc_id in verdicts and plain.crc32(str(doc_id)) % 5 == 0
    ]
    assert (
        np.mean([verdicts[doc_id] for doc_id in held_out_ids if labels[doc_id] == 1])
        > 0.99
    )
    assert (
        np.mean([verdicts[doc_id] for doc_id in held_out_ids if labels[doc_id] == 0])
        < 0.05
    )


def test_menus_and_footers_are_learned_from_recurring_lines(spark):
    pages = [
        f"Home | News | Contact\n{prose(n, 40)}.\n{prose(-n - 1, 60)}.\n(c) 2024 Example"
        for n in range(30)
    ]
    model = train_line_model(
        make_corpus(spark, pages),
        make_doc_attribute_df(spark, "quality", dict.fromkeys(range(30), 1)),
    )
    menu = "\n".join(f"Shop | Page {n} | Help" for n in range(60))
    unseen_pages = [
        f"Start | About us | Jobs\n\n{prose('a', 50)}.\nImprint 2023",
        f"{menu}\n{prose('b', 30)}.",
    ]
    verdicts = collect_by_id(
        assess_quality(make_corpus(spark, unseen_pages), model),
        "boilerplate_lines",
        "kept",
    )
    assert verdicts == {0: ([0, 3], True), 1: (list(range(60)), False)}


@pytest.mark.parametrize(("different_texts", "boilerplate"), [(5, [0, 2]), (4, [])])
def test_line_frequency_includes_unlabelled_texts_and_ignores_duplicates(
    spark, different_texts, boilerplate
):
    pages = [
        f"Home | News | Site {site}\n{prose(f'{site}-{n % different_texts}', 50)}.\n(c) 2024 Site {site}"
        for n in range(5)
        for site in range(30)
    ]
    model = train_line_model(
        make_corpus(spark, pages),
        make_doc_attribute_df(spark, "quality", dict.fromkeys(range(30), 1)),
    )
    unseen_docs = make_corpus(
        spark, [f"Start | About us | Jobs\n{prose('a', 50)}.\nImprint 2023"]
    )
    assert collect_by_id(assess_quality(unseen_docs, model), "boilerplate_lines") == {
        0: (boilerplate,)
    }
