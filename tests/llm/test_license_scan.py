"""Test the containment join against brute force, and license notice and phrase detection on hand-computed cases."""

import random
from fractions import Fraction

import pytest

from tests.llm.support import random_prose, table, with_edge_case_rows
from tests.support import assert_same_rows, physical_plan, collect_rows
from wardlight.llm.containment import containment_join
from wardlight.llm.license_scan import scan_licenses


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)

    def random_token_rows(count, size_limit):
        return [
            (
                n,
                [
                    str(int(rng.paretovariate(0.6)))
                    for _ in range(rng.randrange(size_limit))
                ],
            )
            for n in range(count)
        ]

    blocks = random_token_rows(400, 40)
    templates = random_token_rows(40, 12)
    expected = [
        (
            block_id,
            template_id,
            len(set(block_tokens) & set(template_tokens)) / len(set(template_tokens)),
        )
        for block_id, block_tokens in blocks
        for template_id, template_tokens in templates
        if template_tokens
        and len(set(block_tokens) & set(template_tokens))
        >= threshold * len(set(template_tokens))
    ]
    result_df = containment_join(
        spark.createDataFrame(
            [*blocks, *blocks[:20], (-1, None)], "block long, tokens array<string>"
        ),
        spark.createDataFrame(templates, "template long, tokens array<string>"),
        threshold,
    )
    assert len(expected) > 500
    assert_same_rows(collect_rows(result_df), expected)


def test_detects_license_phrases_and_notices(spark):
    wrapped_notice = (
        "# Permission is hereby given, free of charge, to any person\n"
        "# obtaining a copy of this software and associated documentation files"
    )
    cases = {
        "CC-BY, cc\nby; acc by cc bye": (8, [0, 2], ["cc-by"], ["cc-by"], 0.0),
        "all rights reservedé ALL_RIGHTS\tRESERVED": (
            6,
            [3],
            ["reserved"],
            ["reserved"],
            0.0,
        ),
        "Under the GNU General Public License, version 3.": (
            8,
            [3],
            ["gpl"],
            ["gpl", "gpl-3.0"],
            1.0,
        ),
        "Under the MIT or GNU Lesser General Public License": (
            9,
            [6],
            ["gpl"],
            ["gpl", "lgpl", "mit"],
            1.0,
        ),
        "Under the bridge.\nThe MIT license": (6, [], [], [], 0.0),
        wrapped_notice: (20, [], [], ["mit"], 18 / 19),
    }
    rows = with_edge_case_rows(cases, "cc by, under the MIT License")
    long_text_word_count = len(random_prose(random.Random(0), 6000).split())

    def expected_suffix_match(word_offset):
        return (word_offset + 6, [word_offset], ["cc-by"], ["cc-by", "mit"], 1.0)

    empty_result = (0, [], [], [], 0.0)
    edge_case_results = [
        empty_result,
        empty_result,
        empty_result,
        expected_suffix_match(long_text_word_count),
        expected_suffix_match(0),
        empty_result,
        *map(expected_suffix_match, (5, 1, 1)),
    ]
    result_df = scan_licenses(table(spark, "documents", rows))
    assert_same_rows(
        collect_rows(result_df),
        [
            (row[0], *expected)
            for row, expected in zip(rows, [*cases.values(), *edge_case_results])
        ],
    )
    assert "Python" not in physical_plan(
        result_df
    ) and "MapInArrow" not in physical_plan(result_df)


def test_custom_templates_and_empty_tables(spark):
    rows = [("house", "for staff eyes only")] * 2 + [
        (None, "for"),
        ("empty", ""),
        ("null", None),
    ]
    templates_df = spark.createDataFrame(rows, "label string, text string")
    documents_df = table(spark, "documents", [(1, "Only for the eyes of staff")])
    assert collect_rows(scan_licenses(documents_df, templates_df), "labels") == [
        (["house"],)
    ]
    assert scan_licenses(documents_df.limit(0), templates_df.limit(0)).isEmpty()
