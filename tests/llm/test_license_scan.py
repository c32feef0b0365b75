import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm import queries, statements
from eventweir.llm.license_scan import scan_licenses
from eventweir.llm.license_signatures import SIGNATURES, Signature
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_conflicting_columns,
    make_corpus,
    collect_sorted,
    get_physical_plan,
    prose,
)

LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    " * Licensed under the Apache License,\n * Version 2.0 (the 'License')": [
        "apache-2"
    ],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "under the terms of the GNU General Public License as published by\n"
    "# the Free Software Foundation; either version 2 of the License": ["gpl-2"],
    "GPLv3 or the MIT licence": ["gpl-3", "mit"],
    "// SPDX-License-Identifier: BSD-3-Clause-Clear": ["bsd-3-clause-clear"],
    "SPDX-License-Identifier: MPL-2.0": ["mpl-2"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "It is not licensed under the GPL.": [],
    "Licensed under the Frobnitz terms": ["unidentified"],
    "Sie kommt mit dem Apache nach Hause, general.": [],
}


def test_notices_get_their_most_specific_labels(spark):
    rows = collect_by_id(
        scan_licenses(
            make_corpus(spark, [f"{prose(1)}\n{notice}" for notice in LICENSE_NOTICES])
        )
    )
    assert {
        notice: rows[i].labels for i, notice in enumerate(LICENSE_NOTICES)
    } == LICENSE_NOTICES
    assert all((0 < row.score <= 1) == bool(row.labels) for row in rows.values())


def test_every_signature_match_contains_its_keyword():
    assert len({signature.regex for signature in SIGNATURES}) > 300
    for signature in SIGNATURES:

        @settings(max_examples=8, deadline=None, database=None, derandomize=True)
        @given(st.from_regex(signature.regex, fullmatch=True))
        def assert_contains_keyword(match):
            assert signature.keyword in match.split(" ")

        assert_contains_keyword()


@pytest.mark.parametrize(
    "wording", ["no capitals", "(optional WORD )?license", "PLURALs? only"]
)
def test_keyword_must_be_a_whole_word_in_every_match(wording):
    with pytest.raises(ValueError, match="capitals"):
        Signature("label", 1, wording).keyword


def reference_resolve_matches(
    words: list[str], signatures: list[Signature]
) -> list[tuple]:
    line = f" {' '.join(words)} "
    matches = [
        (
            line.count(" ", 0, m.start()),
            line.count(" ", 0, m.end()),
            signature.priority,
            rule_index,
        )
        for rule_index, signature in enumerate(signatures)
        for m in re.finditer(f" {signature.regex}(?= )", line)
    ]

    def subsumes(other, match) -> bool:
        wins_tiebreak = (other[2], -other[3]) > (match[2], -match[3])
        return (
            other[0] <= match[0]
            and match[1] <= other[1]
            and (other[:2] != match[:2] or wins_tiebreak)
        )

    def overrides(other, match) -> bool:
        return other[0] < match[1] and match[0] < other[1] and other[2] > match[2]

    outermost = [
        match
        for match in matches
        if not any(subsumes(other, match) for other in matches)
    ]
    return sorted(
        match
        for match in outermost
        if not any(overrides(other, match) for other in outermost)
    )


def test_overlap_and_tie_resolution_matches_brute_force(spark):
    rng = random.Random(12)
    phrases = (" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25))
    signatures = [
        Signature(phrase, rng.randint(1, 3), phrase.capitalize()) for phrase in phrases
    ]
    word_lists = [rng.choices("abcd", k=size) for size in range(120)]
    rows = collect_by_id(
        scan_licenses(make_corpus(spark, map(" ".join, word_lists)), signatures)
    )
    for doc_id, words in enumerate(word_lists):
        actual = [(d.start, d.end, d.priority, d.rule) for d in rows[doc_id].detections]
        assert actual == reference_resolve_matches(words, signatures)


def test_base_phrases_match_sql_on_edge_case_texts(spark, tmp_path):
    rng = random.Random(13)
    parts = [
        "under the",
        "MIT license",
        "MİT license",
        "cc_by",
        "NC",
        "ncé",
        "\u212a",
        "😀",
        "2.0",
    ]
    parts += ["Apache\nLicense, Version", "20", "mit licence", "not licensed"]
    texts = [
        *EDGE_CASE_TEXTS,
        *LICENSE_NOTICES,
        *(" ".join(rng.choices(parts, k=50)) for _ in range(200)),
    ]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.license_labels(spark, str(tmp_path))
    assert_matches_sql(
        result_df.drop("labels", "score"), statements.BASE_LICENSES_SQL, str(tmp_path)
    )
    for row in result_df.filter("n_base > 0").collect():
        assert set(row.base_labels.split(",")) <= set(row.labels.split(","))


def test_only_non_alphanumeric_ascii_separates_words(spark):
    characters = [*map(chr, range(0x180)), "\u212a", "\u2003", "語", "😀"]
    texts = [f"MIT{character}license" for character in characters]
    rows = collect_by_id(scan_licenses(make_corpus(spark, [*texts, None, "", "--"])))
    expected = [
        (2, ["mit"]) if c.isascii() and not c.isalnum() else (1, []) for c in characters
    ]
    actual = [(rows[i].n_words, rows[i].labels) for i in range(len(rows))]
    assert actual == [*expected, (0, []), (0, []), (0, [])]


def test_signature_alternatives_match_whole_words_only(spark):
    signatures = [
        Signature("either", 1, "KEY one|two key"),
        Signature("plain", 1, "KEY six"),
    ]
    texts = [
        "key one",
        "a two key",
        "key ones",
        "atwo key",
        "é😀 key six",
        "akey six key sixty",
    ]
    rows = collect_by_id(scan_licenses(make_corpus(spark, texts), signatures))
    spans = [[(d.start, d.end) for d in rows[i].detections] for i in range(len(texts))]
    assert spans == [[(0, 2)], [(1, 3)], [], [], [(1, 3)], []]


def test_plan_uses_regexes_optimized_for_java(spark, corpus_dir):
    plan = get_physical_plan(queries.license_labels(spark, corpus_dir))
    assert not re.search(r"\\x\w\w-\\x\w\w", plan)
    assert " under the mit license(?= )" in plan


def test_handles_many_matches_null_and_duplicate_ids_extra_columns_and_empty_input(
    spark,
):
    texts = ["licensed under the MIT license " * 20_000, None, "CC0", "CC0"]
    scanned_df = scan_licenses(
        add_conflicting_columns(make_corpus(spark, texts, ids=[1, None, 2, 2]))
    )
    summary_df = scanned_df.selectExpr(
        "doc_id", "size(filter(detections, d -> d.base))", "labels"
    )
    assert collect_sorted(summary_df) == [
        (1, 20_000, ["mit"]),
        (2, 0, ["cc0-1"]),
        (2, 0, ["cc0-1"]),
        (None, 0, []),
    ]
    assert scan_licenses(make_corpus(spark, [])).isEmpty()


def test_query_matches_sql_without_shuffle_or_python_udfs(spark, corpus_dir):
    result_df = queries.license_labels(spark, corpus_dir)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Exchange", "EvalPython", "InArrow")
    )
    assert_matches_sql(
        result_df.drop("labels", "score"), statements.BASE_LICENSES_SQL, corpus_dir
    )
