"""License notice detection using an exact set-similarity join between sentences and templates.

A sentence matches a template if it contains at least a given fraction of the template's distinct
words. Words are ordered by sentence frequency across the corpus, rarest first. A match must then
share a word with a short prefix of the template in that order, so only those rare words are used as
join keys. Length and positional filters prune candidates that cannot reach the threshold, and the
rest are verified exactly (Xiao et al., 2008). There are no false negatives.
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.llm.corpus import (
    ascii_lower,
    deduplicate_by_id,
    let,
    materialize,
    text_or_empty,
)

# Matches a word in lowercased text: a run of ASCII letters, digits or any non-ASCII characters.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# A sentence ends at terminal punctuation followed by whitespace, or at an empty line. Wrapped lines are not split.
SENTENCE_BREAK_PATTERN = r"[.!?\n]\s(?<=[.!?]\s|\n\n|\n\r)"

_PREFIX_SCHEMA = """array<struct<
    word: string, rank: int, rarer: array<string>, template: int, label: string, needed: int, whole: array<string>>>"""

# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, sentence) pairs from the standard notices of common licenses.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    ("bsd", "Released under the BSD License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("reserved", "Copyright, all rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.85,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return each `doc_id` with `n_words`, its phrase positions (`places`) and its template `matches`.

    `places` lists (`word`, `label`) for each occurrence of a phrase, where `word` is the 0-based word index.
    `matches` lists (`sentence`, `template`, `label`, `containment`) for every sentence that contains at
    least `threshold` of a template's words, including ties and repeats. Both arrays are sorted, and are
    empty for null or empty text. See the package docstring for how null and duplicate ids, extra
    columns and empty tables are handled. Texts are read once and never shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    word_sets = [(label, set(_split_words(text))) for label, text in templates]
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))
    scanned = materialize(
        _scan_documents(deduplicate_by_id(docs, "text"), vocabulary, phrases),
        "licence-words",
    )
    sentences = scanned.select(
        "doc_id", F.posexplode("sentences").alias("sentence", "words")
    )
    doc_matches = (
        _containment_join(sentences, word_sets, Fraction(str(threshold)))
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("sentence", "template", "label", "containment"))
            ).alias("matches")
        )
    )
    matches = F.coalesce(
        "matches", F.array().cast(doc_matches.schema["matches"].dataType)
    )
    return (
        scanned.drop("sentences")
        .join(doc_matches, "doc_id", "left")
        .withColumn("matches", matches)
    )


def _split_words(text: str) -> list[str]:
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall("[a-z0-9\x80-\U0010ffff]+", lowered)


def _scan_documents(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Return each `doc_id` with `n_words`, `places` and `sentences` (the distinct `vocabulary` words per sentence)."""

    def summarize(sentences: Column) -> Column:
        vocab_words = F.transform(
            sentences,
            lambda words: F.array_distinct(
                F.filter(words, lambda w: w.isin(vocabulary))
            ),
        )
        return let(
            F.flatten(sentences),
            lambda words: F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                _find_phrase_positions(words, phrases).alias("places"),
                vocab_words.alias("sentences"),
            ),
        )

    sentence_texts = F.split(ascii_lower(text_or_empty()), SENTENCE_BREAK_PATTERN)
    sentences = F.transform(
        sentence_texts,
        lambda sentence: F.regexp_extract_all(sentence, F.lit(WORD_PATTERN), 0),
    )
    return docs.select("doc_id", F.inline(F.transform(F.array(sentences), summarize)))


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_occurrences(phrase: list[str], label: str) -> Column:
        def match_at(word: Column, index: Column) -> Column:
            is_match = (word == phrase[0]) & (
                F.slice(words, index + 1, len(phrase)) == F.lit(phrase)
            )
            return F.when(
                is_match,
                F.struct(
                    index.cast("bigint").alias("word"), F.lit(label).alias("label")
                ),
            )

        return F.when(
            F.array_contains(words, phrase[0]),
            F.array_compact(F.transform(words, match_at)),
        ).otherwise(empty)

    empty = F.array().cast("array<struct<word: bigint, label: string>>")
    return F.sort_array(
        F.concat(
            empty,
            *(
                find_occurrences(_split_words(phrase), label)
                for phrase, label in phrases.items()
            )
        )
    )


def _containment_join(
    sentences: DataFrame, templates: list[tuple[str, set[str]]], threshold: Fraction
) -> DataFrame:
    """Return one row per matching (sentence, template) pair."""
    # Only template words are counted, so the templates bound the size of the collect and the broadcast.
    counts = dict(
        sentences.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    words_by_frequency = sorted(
        set().union(*(words for _, words in templates)),
        key=lambda word: (counts.get(word, 0), word),
    )
    rank = {word: position for position, word in enumerate(words_by_frequency, 1)}

    prefixes = []
    for template_id, (label, words) in enumerate(templates):
        sorted_words = sorted(words, key=rank.get)
        min_overlap = math.ceil(threshold * len(words))
        template = {
            "template": template_id,
            "label": label,
            "needed": min_overlap,
            "whole": sorted_words,
        }
        for position, word in enumerate(
            sorted_words[: len(sorted_words) - min_overlap + 1]
        ):
            prefixes.append(
                {
                    "word": word,
                    "rank": rank[word],
                    "rarer": sorted_words[:position],
                    **template,
                }
            )
    prefix_index = sentences.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(prefixes)), _PREFIX_SCHEMA))
    )

    word_order = F.lit(words_by_frequency).cast("array<string>")
    suffix_size = F.size(
        F.filter(
            "words", lambda word: F.array_position(word_order, word) >= F.col("rank")
        )
    )
    overlap = F.size(F.array_intersect("words", "whole"))
    return (
        sentences.withColumn("word", F.explode("words"))
        .join(F.broadcast(prefix_index), "word")
        .filter(F.size("words") >= F.col("needed"))
        .filter(suffix_size >= F.col("needed"))
        # Evaluate each pair only at its rarest shared word to avoid duplicate matches.
        .filter(~F.arrays_overlap("words", "rarer"))
        .filter(overlap >= F.col("needed"))
        .select(
            "doc_id",
            "sentence",
            "template",
            "label",
            (overlap / F.size("whole")).alias("containment"),
        )
    )
