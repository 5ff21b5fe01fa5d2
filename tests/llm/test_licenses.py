import random

import pytest

from hooplake.llm.licenses import TEMPLATES, scan_licenses
from hooplake.llm.queries import license_labels
from tests.llm import plain
from tests.llm.corpora import collect_by_id, make_corpus, prose


def test_license_labels_match_reference(spark, any_corpus):
    data_dir, texts = any_corpus
    columns = (
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
    expected = plain.find_named_licences(texts)
    for doc_id, base_result in expected.items():
        matches = plain.find_template_matches(texts[doc_id], TEMPLATES, 0.85)
        labels = {
            *base_result[4].split(","),
            *(label for _, _, label, _ in matches),
        } - {""}
        score = max(
            [float(base_result[1] > 0), *(containment for *_, containment in matches)]
        )
        expected[doc_id] = (*base_result, ",".join(sorted(labels)), score)
    assert collect_by_id(license_labels(spark, data_dir), *columns) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_candidate_filters_do_not_drop_or_duplicate_matches(spark, threshold):
    rng = random.Random(2)
    words = prose("vocabulary", 14).split()
    templates = [
        (f"t{size}", " ".join(rng.sample(words, size)))
        for size in (0, 1, 2, 5, 5, 8, 10)
    ]
    texts = [
        ". ".join(
            " ".join(rng.choices(words, range(1, 15), k=rng.randint(0, 25)))
            for _ in range(5)
        )
        for _ in range(60)
    ]
    matches_by_id = collect_by_id(
        scan_licenses(make_corpus(spark, texts), templates, threshold), "matches"
    )
    for doc_id, text in enumerate(texts):
        assert list(
            map(tuple, matches_by_id[doc_id][0])
        ) == plain.find_template_matches(text, templates, threshold)


def test_matches_wrapped_and_reworded_notice_but_not_scattered_words(spark):
    texts = [
        "# Permission is hereby granted, free of charge, to any\n# one obtaining a copy of this software and\n"
        "# associated documentation files, to use it.",
        "Das geht mit Sicherheit. It was released under the sun. Nobody had a license.",
    ]
    matches_by_id = collect_by_id(scan_licenses(make_corpus(spark, texts)), "matches")
    assert [(match.label, match.containment) for match in matches_by_id[0][0]] == [
        ("mit", 18 / 19)
    ]
    assert matches_by_id[1] == ([],)
