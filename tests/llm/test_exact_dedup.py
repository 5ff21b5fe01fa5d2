import pytest

from hooplake.llm.exact_dedup import BASE, PRIMES, find_exact_duplicates, fingerprints
from hooplake.llm.queries import exact_duplicate_groups
from tests.llm import plain
from tests.llm.corpora import collect_by_id, make_corpus, prose


def test_duplicate_groups_match_reference(spark, any_corpus):
    data_dir, texts = any_corpus
    groups_df = exact_duplicate_groups(spark, data_dir)
    assert collect_by_id(
        groups_df, "keep_id", "group_size", "kept", "text_sha256"
    ) == plain.exact_duplicates(texts)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 64, 1 << 16])
def test_combined_chunk_hashes_equal_full_text_polynomial_hash(spark, chunk_bytes):
    texts = ["", "é", "x" * 64, prose(1, 200)]
    expected = {
        doc_id: (
            [
                len(data),
                *(
                    sum(byte * pow(BASE, i, p) for i, byte in enumerate(data)) % p
                    for p in PRIMES
                ),
            ],
        )
        for doc_id, data in enumerate(text.encode() for text in texts)
    }
    assert (
        collect_by_id(
            fingerprints(make_corpus(spark, texts), chunk_bytes=chunk_bytes),
            "fingerprint",
        )
        == expected
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    # Modulo 3, fingerprints collide for texts that differ only in a, d, g or A, D, G. The last chunk distinguishes them.
    texts = [f"same start {letter}" for letter in "adgadaAD"]
    groups_df = find_exact_duplicates(
        make_corpus(spark, texts), chunk_bytes=4, primes=[3]
    )
    expected = [(5, 3), (4, 2), (2, 1), (5, 3), (4, 2), (5, 3), (6, 1), (7, 1)]
    assert collect_by_id(groups_df, "keep_id", "group_size") == dict(
        enumerate(expected)
    )
