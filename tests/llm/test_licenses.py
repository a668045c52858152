"""Tests for patience alignment and license notice detection."""

from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm import queries
from kerbside.llm.license_templates import TEMPLATES
from kerbside.llm.licenses import align, longest_increasing_subsequence, scan_licenses
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import create_df

MIT = "Licensed under the MIT License"
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def notices(spark, texts):
    results = collect_by_doc_id(
        scan_licenses(with_conflicting_columns(documents(spark, texts))), "notices"
    )
    return [[tuple(notice) for notice in row] for row in results]


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    increasing_subsequences = [
        subsequence
        for size in range(9)
        for subsequence in combinations(enumerate(values), size)
        if all(a[1] < b[1] for a, b in pairwise(subsequence))
    ]
    result = tuple(longest_increasing_subsequence(list(enumerate(values))))
    assert result in increasing_subsequences and len(result) == len(
        increasing_subsequences[-1]
    )


@given(st.text("abcde", max_size=12), st.text("abcde", max_size=12))
def test_align_pairs_equal_words_in_order(template, text):
    pairs = align(template, text)
    assert all(template[i] == text[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert len(align(template, template)) == len(template)


def test_align_matches_repeated_words_within_gaps():
    template = "x the y MID z the w".split()
    text = "q the r MID s the t".split()
    assert align(template, text) == [(1, 1), (3, 3), (5, 5)]


def test_each_template_matches_only_its_own_license(spark):
    template_texts = [
        template.text.replace("[", "").replace("]", "") for template in TEMPLATES
    ]
    results = notices(
        spark,
        [
            f"{generate_text(1, 40)}\n{text}\n{generate_text(2, 40)}"
            for text in template_texts
        ],
    )
    assert [[notice[:2] for notice in row] for row in results] == [
        [(template.license, 1.0)] for template in TEMPLATES
    ]


def test_coverage_counts_aligned_words_and_requires_license_name(spark):
    texts = [
        "é LICENSED under the terms of Apache license (version 2.0)",
        "Released under the MIT License.",
        "Licensed under the Imaginary License.",
        "License MIT the under licensed",
    ]
    assert notices(spark, texts) == [
        [("Apache-2.0", 1.0, 2, 57)],
        [("MIT", 0.8, 9, 30)],
        [],
        [],
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(3, 300_000)
    null_notices, empty_notices, trailing_notices, repeated_notices = notices(
        spark, [None, "", f"{long_text} {MIT}", f"{MIT}. " * 3]
    )
    assert null_notices == empty_notices == []
    assert trailing_notices == [("MIT", 1.0, len(long_text) + 1, len(long_text) + 31)]
    assert repeated_notices == [
        ("MIT", 1.0, start, start + 30) for start in (0, 32, 64)
    ]
    result_df = scan_licenses(
        create_df(spark, DOCUMENTS_SCHEMA, [(None, MIT), (1, MIT), (1, MIT)])
    )
    assert list(map(len, collect_by_doc_id(result_df, "notices"))) == [1, 1, 1]
    assert notices(spark, []) == []


def test_detects_license_notices_in_sample_data(spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    rows = queries.license_notices(spark, sample).join(docs, "doc_id").collect()
    for row in rows:
        expected_licenses = {
            license_id for line, license_id in NOTICES.items() if line in row.text
        }
        assert expected_licenses <= {
            span.split(":")[0] for span in row.spans.split(",")
        }
        assert (
            row.license is None or "licens" in row.text.lower() or "rights" in row.text
        )
    assert {row.license for row in rows} == {None, *NOTICES.values()}
