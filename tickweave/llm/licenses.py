"""Detect license notices with an exact set-similarity join, using only built-in Spark functions.

Tokens are word bigrams, so word order matters. A block is a sliding window twice as long as the
longest template; blocks overlap by half, so every notice fits entirely within one. A block matches
a template if it contains at least a given fraction of the template's tokens.

Following Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), tokens are
sorted by ascending corpus frequency. Only the prefixes are joined, and length and positional
filters prune candidates before verification. None of the filters introduces false negatives.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tickweave.plans.workspace import pin

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class LicenseTemplate(NamedTuple):
    """A license notice. Within a ``family`` of similar notices, the best match gives the label."""

    label: str
    family: str
    notice: str


# Phrases matched as exact word sequences, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_GNU_NAMES = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_GNU_NOTICES = (
    "licensed under the GNU {} Public License",
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation",
)
_CC_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CC_KINDS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")

# Standard notice text for common licenses.
TEMPLATES = (
    LicenseTemplate(
        "apache-2.0", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("apache-2.0", "apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("mit", "mit", "under the MIT License"),
    LicenseTemplate("mit", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl-2.0", "mpl", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal"),
    *(
        LicenseTemplate(label, "gnu", notice.format(name))
        for label, name in _GNU_NAMES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(f"cc-{kind}", "cc", notice)
        for kind in _CC_KINDS
        for notice in (
            f"CC {kind}",
            "Creative Commons " + "-".join(_CC_TERMS[term] for term in kind.split("-")),
        )
    ),
)


def _split_words(phrase: str) -> list[str]:
    return re.findall(WORD, phrase.encode().lower().decode())


def _template_bigrams(template: LicenseTemplate) -> set[str]:
    words = _split_words(template.notice)
    if len(words) < 2:
        raise ValueError(f"the template {template.notice!r} needs at least two words")
    return {f"{first} {second}" for first, second in zip(words, words[1:])}


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> list[str]:
    return sorted(set().union(*map(_template_bigrams, templates)))


def block_stride(templates: Sequence[LicenseTemplate]) -> int:
    """Return the stride between blocks in words, which is half the block length."""
    return max(len(_split_words(template.notice)) for template in templates)


def _find_phrase_matches(phrases: Mapping[str, str]) -> Column:
    """Return the start position and label of every phrase match in the ``words`` column."""
    tokenized_phrases = [
        (_split_words(phrase), label) for phrase, label in phrases.items()
    ]

    def match_phrase(words: list[str], label: str) -> Column:
        def matches_at(pos: Column) -> Column:
            return reduce(
                and_,
                [
                    get("words", pos + offset) == word
                    for offset, word in enumerate(words)
                ],
            )

        matches = transform(
            F.filter(sequence(lit(0), size("words") - 1), matches_at),
            lambda pos: struct(pos.alias("at"), lit(label).alias("label")),
        )
        return when(array_contains("words", words[0]), matches).otherwise(array())

    empty_matches = array().cast("array<struct<at: int, label: string>>")
    return concat(
        empty_matches,
        *[match_phrase(words, label) for words, label in tokenized_phrases],
    )


def _tokenize_blocks(
    docs_df: DataFrame, templates: Sequence[LicenseTemplate], phrases: Mapping[str, str]
) -> DataFrame:
    """Match phrases and split texts into blocks in one pass, keeping only template tokens."""
    vocabulary = _build_vocabulary(templates)
    stride = block_stride(templates)
    first_words = sorted({token.partition(" ")[0] for token in vocabulary})
    vocabulary_array = split(lit(",".join(vocabulary)), ",")

    def lookup_token_id(word: Column, pos: Column) -> Column:
        token = concat_ws(" ", word, get("words", pos + 1))
        token_id = array_position(vocabulary_array, token).cast("int")
        return when(word.isin(first_words) & token.isin(vocabulary), token_id)

    def build_block(start: Column) -> Column:
        tokens = array_compact(
            array_distinct(F.slice("tokens", start + 1, 2 * stride - 1))
        )
        return struct(start.alias("block_start"), tokens.alias("tokens"))

    lowercase_text = translate(
        coalesce("text", lit("")), ascii_uppercase, ascii_lowercase
    )
    last_start = greatest(size("tokens") - stride - 1, lit(0))
    starts = sequence(lit(0), last_start, lit(stride))
    return pin(
        docs_df.select(
            "doc_id", regexp_extract_all(lowercase_text, lit(WORD), 0).alias("words")
        )
        .select(
            "doc_id",
            _find_phrase_matches(phrases).alias("places"),
            transform("words", lookup_token_id).alias("tokens"),
        )
        .select(
            "doc_id",
            "places",
            size("tokens").cast("long").alias("n_words"),
            F.filter(
                transform(starts, build_block), lambda b: size(b["tokens"]) > 0
            ).alias("blocks"),
            monotonically_increasing_id().alias("row"),
        )
    )


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    rank_of: Mapping[str, int],
    threshold: float,
) -> DataFrame:
    """Return one row per template prefix token. A matching block must contain at least one."""
    template_structs = []
    for template_id, template in enumerate(templates):
        token_ranks = sorted(rank_of[token] for token in _template_bigrams(template))
        fields = {
            "template": template_id,
            "label": template.label,
            "family": template.family,
            "wanted": token_ranks,
            "needed": _min_overlap(template, threshold),
        }
        template_structs.append(
            struct(*[lit(value).alias(name) for name, value in fields.items()])
        )
    prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*template_structs)))
        .select("*", posexplode(prefix).alias("wanted_place", "token"))
    )


def _min_overlap(template: LicenseTemplate, threshold: float) -> int:
    return math.ceil(Fraction(str(threshold)) * len(_template_bigrams(template)))


def _join_blocks_to_templates(
    digest: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Return every (block, template) pair that meets the containment threshold.

    Collected and broadcast data is bounded by the number of template tokens, not by corpus size.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vocabulary = _build_vocabulary(templates)
    blocks_df = digest.select("row", "doc_id", inline("blocks"))
    tokens_df = blocks_df.select(explode("tokens").alias("token"))
    token_counts = dict(tokens_df.groupBy("token").count().collect())
    tokens_by_frequency = sorted(
        enumerate(vocabulary, 1), key=lambda entry: token_counts.get(entry[0], 0)
    )
    rank_of = {token: rank for rank, (_, token) in enumerate(tokens_by_frequency)}
    ranks = lit([rank_of[token] for token in vocabulary])
    prefix_index_df = _build_prefix_index(
        digest.sparkSession, templates, rank_of, threshold
    )

    min_overlap = min(_min_overlap(template, threshold) for template in templates)
    sorted_ranks = sort_array(
        transform("tokens", lambda token: element_at(ranks, token))
    )
    prefix = F.slice("tokens", 1, size("tokens") - min_overlap + 1)
    is_long_enough = size("tokens") >= col("needed")
    max_overlap = least(
        size("tokens") - col("place"), size("wanted") - col("wanted_place")
    )
    is_first_shared_token = ~arrays_overlap(
        F.slice("tokens", 1, col("place")), "wanted"
    )
    overlap = size(array_intersect("tokens", "wanted"))
    return (
        blocks_df.filter(size("tokens") >= min_overlap)
        .withColumn("tokens", sorted_ranks)
        .select("*", posexplode(prefix).alias("place", "token"))
        .join(broadcast(prefix_index_df), "token")
        .filter(is_long_enough & (max_overlap >= col("needed")) & is_first_shared_token)
        .filter(overlap >= col("needed"))
        .withColumn("containment", overlap / size("wanted"))
    )


def find_matching_blocks(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per match with ``doc_id``, the block's word offset, the template's index and
    label, and the containment score. Edge cases are handled as in ``scan_licenses``.
    """
    matches_df = _join_blocks_to_templates(
        _tokenize_blocks(docs_df, templates, {}), templates, threshold
    )
    return matches_df.select(
        "doc_id", "block_start", "template", "label", "containment"
    )


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan each row for exact ``phrases`` and matching license ``templates``.

    ``n_base`` is the number of phrase matches, ``first_word`` and ``last_word`` are their minimum
    and maximum start positions, and ``base_labels`` lists their labels. ``labels`` also includes
    template labels; both lists are sorted and comma-separated. ``score`` is the highest containment
    of any matching phrase or template, or 0 if none match. Only ASCII letters are lowercased.

    - Null or empty text yields no words, no labels and null positions. Long text is not truncated.
    - If templates in a family tie for the best match, all their labels are included.
    - Each input row yields one output row, even if its id is null or duplicated.
    - Empty input yields no rows. Other columns are dropped.
    """
    tokenized_df = _tokenize_blocks(docs_df, templates, phrases)
    matches_by_label = _join_blocks_to_templates(
        tokenized_df, templates, threshold
    ).groupBy("row", "family", "label")
    matches_df = (
        matches_by_label.agg(F.max("containment").alias("containment"))
        .groupBy("row")
        .agg(collect_list(struct("family", "label", "containment")).alias("found"))
    )

    def is_best_in_family(candidate: Column) -> Column:
        def is_better_match(other: Column) -> Column:
            return (other["family"] == candidate["family"]) & (
                other["containment"] > candidate["containment"]
            )

        return ~exists("found", is_better_match)

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    template_labels = coalesce(F.filter("found", is_best_in_family)["label"], array())
    phrase_score = (size("places") > 0).cast("double")
    return tokenized_df.join(matches_df, "row", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.at").cast("long").alias("first_word"),
        array_max("places.at").cast("long").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", template_labels)).alias("labels"),
        greatest(phrase_score, array_max("found.containment")).alias("score"),
    )
