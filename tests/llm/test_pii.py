"""Test PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from kerbside.llm import queries
from kerbside.llm.pii import (
    RECOGNIZERS,
    find_pii,
    mask_pii,
    passes_luhn,
    passes_mod97,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    with_conflicting_columns,
    documents,
)
from tests.support import assert_rows, create_df


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_card(text):
    luhn_digits = [
        d * 2 - 9 * (d > 4) if i % 2 else d
        for i, d in enumerate(extract_digits(text)[::-1])
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii_spans(spark, texts):
    return collect_by_doc_id(
        find_pii(with_conflicting_columns(documents(spark, texts))), "personal_data"
    )


def test_checksums_detect_single_digit_errors():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod97("GB82 WEST 1234 5698 7654 32")
    assert not passes_mod97("GB82WEST12345698765433")


def test_core_pii_types_match_reference_detectors_on_random_text(spark):
    parts = [
        *"..@@+- ()aé😀٣",
        "1",
        "25",
        "256",
        "007",
        "4111",
        "1111",
        "x@y.z",
        " order ",
        "1.2.",
    ]
    parts += ["4111111111111111", "+44 20 7946", "0958"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(3000)]
    spans_by_doc = [
        [s[:3] for s in spans if s.kind in REFERENCE_DETECTORS]
        for spans in find_pii_spans(spark, texts)
    ]
    assert spans_by_doc == list(map(plain_spans, texts))
    assert {span[0] for spans in spans_by_doc for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_additional_pii_types_require_checksum_or_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay to GB83 WEST 1234 5698 7654 32 today": [],
        "from 2001:db8::8a2e:370:7334 at 12:30:45": ["ipv6"],
        "it is 123-45-6789": ["ssn"],
        "serial 123-45-6789 or 666-45-6789": [],
        "insurance number 046 454 286": ["social_insurance"],
        "insurance number 046 454 287": [],
        "call (202) 555-0143": ["local_phone"],
        "in all 2025550143 grains": [],
        "call +1 (202) 555-0143": ["phone"],
    }
    assert [[s.kind for s in spans] for spans in find_pii_spans(spark, cases)] == list(
        cases.values()
    )


def test_context_words_adjust_confidence_score(spark):
    spans_by_doc = find_pii_spans(
        spark, [f"{word} 10.0.0.1" for word in ("Server", "at", "version")]
    )
    assert [spans[0].score for spans in spans_by_doc] == [1.0, 0.7, 0.5]


def test_masks_overlapping_spans_once_and_preserves_other_text(spark):
    texts = [None, "", "é a@b.example, 10.0.0.1.", "x 10.0.0.1@b.example y", "plain"]
    docs_df = with_conflicting_columns(documents(spark, texts))
    masked_df = mask_pii(docs_df)
    assert collect_by_doc_id(masked_df, "text") == [
        None,
        "",
        "é [EMAIL], [IP].",
        "x [EMAIL] y",
        "plain",
    ]
    assert masked_df.columns == docs_df.columns


def test_handles_null_empty_long_and_duplicate_documents(spark):
    long_text = f"{'a' * 1_000_000}@ {'1' * 1_000_000} {'0' * 5000}1.2.3.4 a@b.example"
    null_spans, empty_spans, long_spans = find_pii_spans(spark, [None, "", long_text])
    assert null_spans == empty_spans == []
    assert [(s.kind, s.end) for s in long_spans] == [
        ("ip", len(long_text) - 12),
        ("email", len(long_text)),
    ]
    duplicates_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(None, "a@b.example"), (1, "a@b.example")] * 2
    )
    assert (
        list(map(len, collect_by_doc_id(find_pii(duplicates_df), "personal_data")))
        == [1] * 4
    )
    assert find_pii_spans(spark, []) == [] == mask_pii(documents(spark, [])).collect()


def test_report_counts_and_hashes_core_pii_spans(spark, sample):
    expected = []
    for row in queries.read_table(spark, sample, "documents").collect():
        spans = plain_spans(row.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows(queries.personal_data_spans(spark, sample), expected)


def test_masks_spaced_ibans_regardless_of_trailing_text(spark):
    # The IBANs are example numbers and the sentences are synthetic.
    belgian_iban = "BE68 5390 0754 7034"
    spanish_iban = "ES91 2100 0418 4502 0005 1332"
    cases = {
        f"pay {spanish_iban} 100 EUR": "pay [IBAN] 100 EUR",
        f"{belgian_iban} 2026 RENT": "[IBAN] 2026 RENT",
        f"{belgian_iban} BIC unknown": "[IBAN] BIC unknown",
        f"{belgian_iban} {spanish_iban}": "[IBAN] [IBAN]",
        "to MT84 MALT 0110 0001 2345 MTLC AST0 01S.": "to [IBAN].",
        "BE68 5390 0754 7035 BIC": "BE68 5390 0754 7035 BIC",
    }
    iban_recognizers = [
        recognizer for recognizer in RECOGNIZERS if recognizer.kind == "iban"
    ]
    masked_df = mask_pii(documents(spark, list(cases)), iban_recognizers)
    assert collect_by_doc_id(masked_df, "text") == list(cases.values())
