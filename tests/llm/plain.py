"""Brute-force reference implementations of the corpus operators. Each takes texts by id and treats None as empty."""

import hashlib
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

WHITESPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def shingles(text):
    tokens = words(lower(text))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def near_duplicates(texts, threshold=Fraction(85, 100)):
    """Return (n_shingles, component_id, kept) by id, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted([find_root(a), find_root(b)])
            parent[high] = low
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            find_root(doc_id),
            find_root(doc_id) == doc_id,
        )
        for doc_id in shingle_sets
    }


def licence_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_named_licences(texts):
    """Return (n_words, n_base, first_word, last_word, base_labels) by id."""
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    result = {}
    for doc_id, text in texts.items():
        tokens = licence_words(text)
        matches = [
            (i, label)
            for phrase, label in phrases.items()
            for i in range(len(tokens))
            if " ".join(tokens[i : i + phrase.count(" ") + 1]) == phrase
        ]
        starts = [i for i, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        result[doc_id] = (
            len(tokens),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )
    return result


def find_template_matches(text, templates, threshold):
    """Return (sentence, template, label, containment) for every sentence-template pair that meets the threshold."""
    sentences = [
        set(licence_words(part))
        for part in re.split(r"[.!?][\x20\x09-\x0D]|\n[\n\r]", text or "")
    ]
    tokenized_templates = [
        (label, set(licence_words(template))) for label, template in templates
    ]
    return [
        (
            sentence_index,
            template_index,
            label,
            len(sentence_words & template_words) / len(template_words),
        )
        for sentence_index, sentence_words in enumerate(sentences)
        for template_index, (label, template_words) in enumerate(tokenized_templates)
        if template_words
        and len(sentence_words & template_words)
        >= Fraction(str(threshold)) * len(template_words)
    ]


def exact_duplicates(texts):
    """Return (keep_id, group_size, kept, text_sha256) by id."""
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[lower(text)].append(doc_id)
    return {
        doc_id: (max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    }


def repeated_passages(texts, width=100):
    """Return (n_bytes, removed spans, retained bytes) by id."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                removal_mask[i : i + width] = b"\1" * width
            seen.add(data[i : i + width])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
        )
    return result


def compute_quality_counts(texts):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) by id."""
    result = {}
    for doc_id, text in texts.items():
        tokens, lines = words(text), [
            line for line in (text or "").split("\n") if words(line)
        ]
        ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
        counts = Counter(ngrams)
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        result[doc_id] = (
            len(tokens),
            sum(map(len, tokens)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(covered),
        )
    return result


def without_frequent_lines(texts, min_docs=10, min_chars=1):
    """Return (n_lines, n_dropped, remaining text) by id."""

    def normalize(line):
        return lower(line.strip(WHITESPACE))

    lines_by_id = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_freq = Counter(
        key
        for lines in lines_by_id.values()
        for key in set(map(normalize, lines))
        if len(key) >= min_chars
    )
    retained = {
        doc_id: [line for line in lines if doc_freq[normalize(line)] < min_docs]
        for doc_id, lines in lines_by_id.items()
    }
    return {
        doc_id: (
            len(lines),
            len(lines) - len(retained[doc_id]),
            "\n".join(retained[doc_id]),
        )
        for doc_id, lines in lines_by_id.items()
    }


def pieces(texts, tokenizer, max_length=4096):
    """Tokenize and split each text, returning token ids keyed by (doc_id, piece)."""
    result = {}
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        result |= {
            (doc_id, i // max_length): ids[i : i + max_length]
            for i in range(0, len(ids), max_length)
        }
    return result


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def crc32(data):
    return zlib.crc32(data if isinstance(data, bytes) else (data or "").encode())


def check_sequence_lengths(rows):
    """Assert that the pieces of each sequence are contiguous, and return the token count per sequence."""
    lengths = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        lengths.append(0)
        for piece in group:
            assert piece.offset == lengths[-1]
            lengths[-1] += piece.length
    return lengths
