"""Detect license notices by key phrase matching and by set containment between text blocks and notice templates."""

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.containment import containment_join
from wardlight.llm.corpus import (
    extract_normalized_words,
    document_key,
    index_array,
    select_texts,
)

# Maps lowercase key phrases to license labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard grant and notice text for widely used licenses.
NOTICES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl-2.0", "under the GNU General Public License, version 2"),
    ("gpl-3.0", "under the GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
MIN_CONTAINMENT = Fraction(9, 10)

# Split only on newlines that follow a sentence or precede a blank line, so hard-wrapped sentences stay in one block.
BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return `NOTICES` as a DataFrame with ``label`` and ``text`` columns."""
    notices = [
        F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"))
        for label, text in NOTICES
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(notices)))


def find_notice_blocks(
    documents: DataFrame,
    templates: DataFrame | None = None,
    min_containment: Fraction = MIN_CONTAINMENT,
) -> DataFrame:
    """Find the text blocks that contain at least `min_containment` of a template's distinct words.

    `templates` has ``label`` and ``text`` columns and defaults to `NOTICES`. The result has the document ``key``,
    a zero-based ``block_number``, ``label``, ``template`` and ``containment``.
    """
    templates = (
        standard_templates(documents.sparkSession) if templates is None else templates
    )
    templates = templates.select("label", "text").dropna().distinct()
    keyed = templates.withColumn(
        "template", F.struct("label", F.xxhash64("text").alias("digest"))
    )
    blocks = (
        select_texts(documents)
        .select(document_key("text"), "text")
        .select(
            "key",
            F.posexplode_outer(F.split("text", BLOCK_END)).alias(
                "block_number", "content"
            ),
        )
        .select(
            F.struct("key", "block_number").alias("block"),
            extract_normalized_words("content").alias("tokens"),
        )
    )
    matches = containment_join(
        blocks,
        keyed.withColumn("tokens", extract_normalized_words("text")),
        min_containment,
    )
    return matches.join(keyed, "template").selectExpr(
        "block.*", "label", "text AS template", "containment"
    )


def _find_phrase_starts(words: Column, phrase: str) -> Column:
    """Return the start indices of `phrase` in `words`. Only the few texts that contain all its words are scanned."""
    terms = phrase.split()
    starts = F.filter(
        index_array(F.size(words) - len(terms) + 1),
        lambda start: F.slice(words, start + 1, len(terms)) == F.lit(terms),
    )
    return F.when(
        reduce(and_, (F.array_contains(words, term) for term in terms)), starts
    ).otherwise(F.array())


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    min_containment: Fraction = MIN_CONTAINMENT,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return the license matches for each document, using only built-in Spark functions.

    Columns are ``doc_id``, ``n_words``, ``phrase_starts`` (zero-based word indices), ``phrase_labels``, ``labels``
    (including those from `find_notice_blocks`) and ``containment`` (the maximum over matching blocks, or 0 if there
    are none). Arrays are sorted.

    Returns one row per input row, including duplicates and rows with a null ID; empty input produces no rows. Null or
    empty texts have no words or labels, and long texts are not truncated. If several templates match equally well,
    all their labels are returned. Templates with a null label or text are ignored, as are other columns.
    """
    notice_matches = (
        find_notice_blocks(documents, templates, min_containment)
        .groupBy("key")
        .agg(
            F.collect_set("label").alias("notice_labels"),
            F.max("containment").alias("containment"),
        )
    )
    phrase_matches = [
        F.struct(
            F.lit(label).alias("label"),
            _find_phrase_starts(F.col("words"), phrase).alias("starts"),
        )
        for phrase, label in phrases.items()
    ]
    return (
        select_texts(documents)
        .select(document_key("text"), extract_normalized_words("text").alias("words"))
        .select(
            "key",
            F.size("words").cast("bigint").alias("n_words"),
            F.array(phrase_matches)
            .cast("array<struct<label: string, starts: array<int>>>")
            .alias("found"),
        )
        .join(notice_matches, "key", "left")
        .withColumn(
            "phrase_labels",
            F.expr(
                "array_distinct(filter(found, phrase -> size(phrase.starts) > 0).label)"
            ),
        )
        .selectExpr(
            "key.doc_id",
            "n_words",
            "sort_array(flatten(found.starts)) AS phrase_starts",
            "sort_array(phrase_labels) AS phrase_labels",
            "sort_array(array_union(phrase_labels, coalesce(notice_labels, array()))) AS labels",
            "coalesce(containment, 0) AS containment",
        )
    )
