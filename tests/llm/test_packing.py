import os
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hooplake.llm.packing import assemble_sequences, pack_pieces, pack_sum_of_squares
from hooplake.llm.queries import packed_sequences
from hooplake.llm.tokens import CachedWordEncoder, tokenize_pieces
from tests.llm import plain
from tests.llm.corpora import make_corpus, prose

FRAGMENTS = [
    "word",
    "It",
    "'s",
    ".",
    ",",
    "!",
    "~",
    " ",
    "\n",
    "\u0301",
    "Σ",
    "7",
    "<|endoftext|>",
]


def test_pieces_match_reference_tokenization_and_pack_densely(
    spark, any_corpus, tokenizer
):
    data_dir, texts = any_corpus
    rows = packed_sequences(spark, data_dir).collect()
    assert sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    ) == sorted(
        (doc_id, piece, 4096 * piece, len(ids), plain.crc32(plain.pack_ids(ids)))
        for (doc_id, piece), ids in plain.pieces(texts, tokenizer).items()
    )
    sequence_lengths = plain.check_sequence_lengths(rows)
    assert max(sequence_lengths, default=0) <= 4096
    assert len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer_file):
    return CachedWordEncoder(
        Path(tokenizer_file).read_text("utf-8"), cache_bits=4, cached_ids=50
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_word_cache_does_not_change_token_ids(forgetful_encoder, tokenizer, texts):
    ids, offsets = forgetful_encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    gaps = []
    for length, (sequence_id, offset) in zip(
        lengths, pack_sum_of_squares(lengths, 12), strict=True
    ):
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        costs = {
            i: sum_of_squares([*gaps[:i], gaps[i] - length, *gaps[i + 1 :]])
            for i in candidates
        }
        if costs:
            assert costs[sequence_id] == min(costs.values())
        else:
            assert sequence_id == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="13 tokens"):
        pack_sum_of_squares([13], 12)


def test_sequences_from_multiple_packing_groups_decode_to_original_texts(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [f"  {prose(n, n % 40)}\n" for n in range(200)]
    pieces_df = tokenize_pieces(
        make_corpus(spark, texts), tokenizer_path, max_length=64, end_id=1
    ).selectExpr("*", "'clash' AS offset")
    packed_df = pack_pieces(pieces_df, 64, lane_pieces=100)
    sequences = {
        row.sequence_id: memoryview(row.ids).cast("I")
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64
    ids_by_doc = [[] for _ in texts]
    for row in packed_df.orderBy("piece").collect():
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert (
        Tokenizer.from_file(tokenizer_path).decode_batch(
            [ids[:-1] for ids in ids_by_doc]
        )
        == texts
    )
