"""Tests for the toxicity models. The "toxic" words used here are made-up nonsense words."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hooplake.llm.queries import toxicity_scores
from hooplake.llm.toxicity import kneser_ney, score_toxicity, train_toxicity
from hooplake.operators.skew import MAX_GROUP_ROWS_KEY
from tests.llm import plain
from tests.llm.corpora import (
    collect_by_id,
    read_column_by_id,
    make_corpus,
    edited,
    make_doc_attribute_df,
    prose,
)


def test_every_document_gets_a_score(spark, any_corpus):
    data_dir, texts = any_corpus
    scored = collect_by_id(
        toxicity_scores(spark, data_dir), "held_out", "score", "predicted"
    )
    assert scored.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in scored.items():
        assert held_out == (plain.crc32(str(doc_id)) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        assert plain.words(texts[doc_id]) or not predicted


def test_predictions_agree_with_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predicted = collect_by_id(
        toxicity_scores(spark, data_dir).filter("held_out"), "predicted"
    )
    labels = read_column_by_id(data_dir, "labels", "toxic")
    assert (
        np.mean([flag for doc_id, flag in predicted.items() if labels.get(doc_id) == 1])
        > 0.9
    )
    assert (
        np.mean([flag for doc_id, flag in predicted.items() if labels.get(doc_id) == 0])
        < 0.01
    )


def test_held_out_labels_do_not_affect_scores(spark, medium_dir, tmp_path):
    labels = pq.read_table(f"{medium_dir}/labels.parquet")
    rows = [
        {**row, "toxic": row["toxic"] ^ (plain.crc32(str(row["doc_id"])) % 5 == 0)}
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{medium_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert collect_by_id(
        toxicity_scores(spark, str(tmp_path)), "score"
    ) == collect_by_id(toxicity_scores(spark, medium_dir), "score")


def test_kneser_ney_matches_hand_computed_values():
    non_toxic, toxic = kneser_ney(
        np.array([[[4.0, 0], [0, 0]], [[2, 1], [1, 0]]]), discount=0.5
    )
    # Across both classes, symbol 0 follows two contexts and symbol 1 follows one: continuation probabilities 2/3 and 1/3.
    assert non_toxic == pytest.approx(np.array([[23 / 24, 1 / 24], [23 / 24, 1 / 24]]))
    assert toxic == pytest.approx(np.array([[19 / 24, 5 / 24], [43 / 48, 5 / 48]]))


def test_scoring_detects_unseen_inflections_is_length_invariant_and_does_not_truncate(
    spark,
):
    # Keep the two toxic words apart: if one always followed the other, it would be learned as part of a phrase.
    texts = [
        (
            prose(n, 60)
            if n % 4
            else f"{prose(n, 30)} grobnak{n} {prose(-n - 1, 30)} zzurk ok"
        )
        for n in range(200)
    ]
    model = train_toxicity(
        make_corpus(spark, texts),
        make_doc_attribute_df(spark, "toxic", {n: int(n % 4 == 0) for n in range(200)}),
    )
    toxic_text = f"{prose('a', 40)} Grobnakish! "
    eval_texts = [
        prose("a", 40),
        toxic_text,
        toxic_text * 500,
        prose("b", 100_000) + " zzurk" * 5000,
        None,
    ]
    scored = collect_by_id(
        score_toxicity(make_corpus(spark, eval_texts), model), "score"
    )
    clean_score, short_score, long_score, toxic_suffix_score, null_score = (
        scored[doc_id][0] for doc_id in range(5)
    )
    assert max(clean_score, null_score) < 0.5 < min(short_score, toxic_suffix_score)
    assert long_score == pytest.approx(short_score, abs=0.05)


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    texts = [
        prose(n, 60) if n % 4 else f"{prose(n, 30)} zzurk {prose(-n - 1, 30)}"
        for n in range(200)
    ]
    benign_text = prose("much copied", 80)
    texts += [f"{edited(benign_text, n % 80, tag=f'v{n}-')} zzurk" for n in range(400)]
    labels = make_doc_attribute_df(
        spark, "toxic", {n: int(n % 4 == 0 or n >= 200) for n in range(600)}
    )
    model = train_toxicity(make_corpus(spark, texts), labels)
    scored = collect_by_id(
        score_toxicity(
            make_corpus(spark, [benign_text, f"{benign_text} zzurk"]), model
        ),
        "score",
    )
    assert scored[0][0] < 0.5 < scored[1][0]


def test_distinguishes_long_toxic_stem_from_benign_words_with_same_prefix(spark):
    texts = [
        f"{prose(n, 30)} grob{'let' if n % 4 else 'nak'}{n} {prose(-n - 1, 30)}"
        for n in range(200)
    ]
    model = train_toxicity(
        make_corpus(spark, texts),
        make_doc_attribute_df(spark, "toxic", {n: int(n % 4 == 0) for n in range(200)}),
    )
    eval_texts = [f"{prose('a', 40)} {word}" for word in ("grobletish", "grobnakish")]
    scored = collect_by_id(
        score_toxicity(make_corpus(spark, eval_texts), model), "score"
    )
    assert scored[0][0] < 0.5 < scored[1][0]


def test_learns_rare_toxic_word_among_thousands_of_stronger_features(spark):
    def make_shuffled_text(prefix, seed):
        return " ".join(
            f"{prefix}{n:03x}" for n in np.random.default_rng(seed).permutation(1100)
        )

    texts = [
        (
            make_shuffled_text("k", n)
            if n % 2
            else make_shuffled_text("q", n) + " zzurk" * 20 * (n < 40)
        )
        for n in range(80)
    ]
    model = train_toxicity(
        make_corpus(spark, texts),
        make_doc_attribute_df(spark, "toxic", {n: 1 - n % 2 for n in range(80)}),
    )
    scored = collect_by_id(
        score_toxicity(make_corpus(spark, ["zzurk " * 10, "neutral " * 10]), model),
        "score",
    )
    assert scored[0][0] > max(0.5, scored[1][0] + 0.1)


@pytest.mark.parametrize("filter_words", [1 << 20, 1])
def test_table_scores_match_matrix_scores_regardless_of_filter_saturation(
    spark, setting, monkeypatch, filter_words
):
    monkeypatch.setattr("hooplake.llm.toxicity.FILTER_WORDS", filter_words)
    inserted_phrases = [
        f"grobnak{n} zzurk" if n % 4 == 0 else "kindly" if n % 2 else ""
        for n in range(200)
    ]
    texts = [
        f"{prose(n, 20)} {phrase} {prose(-n - 1, 20)}"
        for n, phrase in enumerate(inserted_phrases)
    ]
    docs = make_corpus(
        spark, [*texts, None, "", "zzurk grobnakish kindly zzurk zzurk", "Kindly!"]
    )
    labels = make_doc_attribute_df(
        spark, "toxic", {n: int(n % 4 == 0) for n in range(202)}
    )

    def train_and_score():
        return {
            doc_id: score
            for doc_id, score in score_toxicity(
                docs, train_toxicity(docs, labels)
            ).collect()
        }

    matrix_scores = train_and_score()
    assert matrix_scores[1] < 0.5 < matrix_scores[0]
    with setting(MAX_GROUP_ROWS_KEY, 50):
        assert train_and_score() == pytest.approx(matrix_scores)


def test_single_class_training_yields_no_toxic_predictions(spark):
    docs = make_corpus(spark, ["zzurk zzurk"] * 20)
    model = train_toxicity(
        docs, make_doc_attribute_df(spark, "toxic", dict.fromkeys(range(20), 1))
    )
    assert score_toxicity(docs, model).filter("score >= 0.5").isEmpty()
