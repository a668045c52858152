"""Detect and mask personally identifiable information (PII).

A regular expression finds candidate spans, a validator confirms them, and nearby words raise or
lower their score. Ambiguous formats, such as a bare ten-digit number, start below the threshold and
are reported only with supporting context.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from kerbside.llm.frames import batched_arrow_udf

Span = tuple[str, int, int, float]

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)

# Context window around a span, in characters, and the score boost and penalty for context words.
_BEFORE, _AFTER = 40, 20
_SUPPORT, _DOUBT = 0.3, 0.2
# Words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

# Countries whose IBAN length is a multiple of four, keyed by the number of four-character groups.
_IBAN_COUNTRIES_BY_GROUP_COUNT = {
    4: "BE",
    5: "AT BA EE KZ LT LU MN XK",
    6: "AD CZ ES MD PK RO SA SE SK TN VG",
    7: "AL AZ BY CY DO GT HU LB NI PL SV",
    8: "LC",
}


def _extract_digits(text: str) -> str:
    return regex.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum used by payment cards and several national ID numbers."""
    undoubled_sum = sum(map(int, digits[-1::-2]))
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (undoubled_sum + doubled_sum) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN."""
    iban = account.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(digits) % 97 == 1


def _trim_iban(text: str) -> str:
    """Strip a trailing amount or word that was matched as part of the IBAN."""
    group_counts = [
        count
        for count, countries in _IBAN_COUNTRIES_BY_GROUP_COUNT.items()
        if text[:2] in countries.split()
    ]
    return (
        " ".join(text.split(" ")[: group_counts[0]])
        if group_counts and not passes_mod97(text)
        else text
    )


def _is_valid_luhn_number(least: int, most: int, text: str) -> bool:
    digits = _extract_digits(text)
    return least <= len(digits) <= most and passes_luhn(digits)


def _is_valid_phone_number(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _is_valid_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _is_valid_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: Regex for leftmost, non-overlapping candidates. Invalid candidates are dropped.
        hint: RE2 prefilter for skipping texts quickly. Must match any text ``pattern`` matches.
        validate: Returns whether a candidate is valid.
        score: Base score of a valid span, before context adjustments.
        context: Space-separated lowercase words that boost the score.
        trim: Strips trailing text from a candidate when the pattern can't avoid overmatching.
    """

    kind: str
    pattern: str
    hint: str
    validate: Callable[[str], bool]
    score: float
    context: str
    trim: Callable[[str], str] = str

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the validated spans in ``text`` with their scores."""
        pattern = regex.compile(self.pattern)
        search_pos = 0
        while search_pos < len(text) and (match := pattern.search(text, search_pos)):
            candidate = self.trim(match[0])
            start = match.start()
            end = match.start() + len(candidate)
            search_pos = max(end, start + 1)
            if self.validate(candidate):
                context_text = f"{text[max(0, start - _BEFORE) : start]} {text[end : end + _AFTER]}"
                nearby_words = set(regex.findall(r"\p{L}+", context_text.lower()))
                boost = 0 if nearby_words.isdisjoint(self.context.split()) else _SUPPORT
                penalty = (
                    0 if nearby_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS) else _DOUBT
                )
                yield self.kind, start, end, round(
                    min(1.0, self.score + boost - penalty), 2
                )


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
_HOST_CONTEXT_WORDS = "address adresse client dirección host ip login server"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile móvil phone tel telefon teléfono telephone téléphone"
)

# Possessive quantifiers and (*SKIP) keep the search linear on long runs without changing matches.
RECOGNIZERS = (
    Recognizer(
        "email",
        pattern=r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        validate=bool,
        score=0.9,
        context="contact correo courriel email kontakt mail mailto write",
    ),
    Recognizer(
        "ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        validate=_is_valid_ipv4,
        score=0.7,
        context=_HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        pattern=r"[0-9]++(?:[ -][0-9]++)*+",
        hint=r"(?:[0-9][ -]?){14}",
        validate=partial(_is_valid_luhn_number, 14, 19),
        score=0.8,
        context=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        validate=_is_valid_phone_number,
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        pattern=(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
        ),
        hint=r"[A-Z]{2}[0-9]{2}",
        validate=passes_mod97,
        score=0.8,
        context="account bank compte cuenta iban konto transfer",
        trim=_trim_iban,
    ),
    Recognizer(
        "ipv6",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{4}:)(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{1,4}(?![\w:])",
        hint=r"[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        validate=_is_valid_ipv6,
        score=0.6,
        context=_HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=r"[0-9]{3}-[0-9]{2}-",
        validate=_is_valid_ssn,
        score=0.5,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        "social_insurance",
        pattern=r"(?<!\w|[0-9][ -])[0-9]{3}([ -]?)[0-9]{3}\1[0-9]{3}(?!\w|[ -][0-9])",
        hint=r"(?:[0-9]{3}[ -]?){3}",
        validate=partial(_is_valid_luhn_number, 9, 9),
        score=0.3,
        context="assurance insurance",
    ),
    Recognizer(
        "local_phone",
        pattern=r"(?<![\w+(]|[0-9)][ .-]?)\(?[0-9]{2,5}(?:\)? ?[.-]?[0-9]){5,13}(?![ .-]?[0-9]|\w)",
        hint=r"(?:[0-9][ ().-]*){10}",
        validate=_is_valid_phone_number,
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
)


def _find_spans(
    recognizers: Sequence[Recognizer], min_score: float, texts: pa.Array
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        matches_hint = pc.match_substring_regex(texts, recognizer.hint).fill_null(False)
        for row in np.flatnonzero(matches_hint):
            spans = recognizer.spans(texts[row].as_py())
            spans_by_row[row] += (span for span in spans if span[3] >= min_score)
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``personal_data``: the ``(kind, start, end, score)`` spans scoring ``min_score`` or more.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start, then by
    recognizer order; spans of different kinds may overlap. At the default threshold, negative
    context never suppresses a validated email, ip, card or phone.

    Each row, including duplicates, is scanned independently and in full. Null and empty texts have
    no spans, and empty input gives empty output. An existing ``personal_data`` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _find_spans(recognizers, min_score, texts), pa.list_(_SPAN_ARROW_TYPE)
        )

    return docs.withColumn(
        "personal_data", batched_arrow_udf(detect_batch, _SPANS_SCHEMA)("text")
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, named after the first. All other content,
    including nulls, is unchanged.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans(recognizers, min_score, texts)
        masked_texts = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return pc.replace_with_mask(
            texts, list(map(bool, spans_by_row)), pa.array(masked_texts, texts.type)
        )

    return docs.withColumn("text", batched_arrow_udf(mask_batch, "string")("text"))
