"""Tests for column expressions against plain Python reference results."""

import csv
import io
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, when

from kerbside.functions import clock, csv_text, instants, numbers, text
from kerbside.schemas import STRING, struct_type
from tests.support import evaluate, create_df, utc

ZONE = "Australia/South"

# Each Hypothesis example is a batch of values to amortise the overhead of a Spark job.
batch_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def batch_strategy(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=60, max_size=60)


def test_parse_integer_accepts_only_ascii_64_bit_integers(spark):
    valid = {"7": 7, " +007 ": 7, "-9223372036854775808": -(2**63)}
    invalid = [
        "",
        " ",
        "1.0",
        "1e3",
        "9223372036854775808",
        "1\n",
        "\t1",
        "١",
        "- 1",
        None,
    ]
    actual = evaluate(
        spark, "v string", [*valid, *invalid], numbers.parse_integer(col("v"))
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_is_double_accepts_only_finite_decimals(spark):
    valid = ["1", " -1.5 ", ".5", "5.", "+1e-3", "1E+308"]
    invalid = [
        "",
        ".",
        "1,5",
        "NaN",
        "Infinity",
        "1e309",
        "1d",
        "1f",
        "0x1p3",
        "1e",
        "1.5\n",
    ]
    actual = evaluate(spark, "v string", valid + invalid, numbers.is_double(col("v")))
    assert actual == [True] * len(valid) + [False] * len(invalid)


@batch_settings
@given(
    batch_strategy(st.tuples(st.integers(-(10**18), 10**18), st.integers(1, 10**12)))
)
def test_round_ratio_rounds_half_away_from_zero_without_double_rounding(spark, ratios):
    ratios += [(1, 8), (-1, 8), (201, 200), (4_999_999_999, 10**12), (-1, 1000)]
    rounded = numbers.round_ratio(col("a"), col("b"))
    with localcontext(prec=80):
        expected = [
            (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in ratios
        ]
    assert evaluate(spark, "a long, b long", ratios, rounded) == [
        float(value) for value in expected
    ]


def test_clock_parsing_accepts_times_past_midnight_and_rejects_malformed_input(spark):
    valid = {"25:10:00": (90600, 1), "9:05:00": (32700, 9), "06:99:99": (27639, 6)}
    invalid = [
        "bad",
        "",
        "9:05",
        "9:5:00",
        " 9:05:00",
        "9:05:00\n",
        "9" * 16 + ":00:00",
        None,
    ]
    seconds_and_hour = array(
        clock.parse_clock_seconds(col("v")), clock.parse_clock_hour(col("v"))
    )
    actual = evaluate(spark, "v string", [*valid, *invalid], seconds_and_hour)
    assert list(map(tuple, actual)) == [*valid.values(), *[(None, None)] * len(invalid)]


def test_time_bucket_boundaries(spark):
    actual = evaluate(
        spark,
        "h long",
        [6, 7, 9, 10, 15, 16, 18, 19, None],
        clock.time_bucket(col("h")),
    )
    assert [label and label[:2] for label in actual] == [
        *"Of AM AM Mi Mi PM PM Of".split(),
        None,
    ]


def test_delay_counts_local_minute_boundaries_crossed(spark):
    monday = date(2026, 10, 5)
    dst_start_date = date(2026, 10, 4)
    cases = {
        (datetime.fromisoformat("2026-10-05T08:01:10+10:30"), monday, 28830): 1,
        (datetime.fromisoformat("2026-10-05T07:59:50+10:30"), monday, 28830): -1,
        (datetime.fromisoformat("2026-10-05T08:00:59+10:30"), monday, 28830): 0,
        (datetime.fromisoformat("2026-10-06T01:12:00+10:30"), monday, 90600): 2,
        (datetime.fromisoformat("2026-10-04T03:00:00+10:30"), dst_start_date, 7140): 61,
        (None, monday, 0): None,
    }
    delay = clock.delay_minutes(col("at"), col("day"), col("due"), ZONE)
    assert evaluate(spark, "at timestamp, day date, due long", cases, delay) == [
        *cases.values()
    ]


def test_scheduled_datetime_rolls_over_and_ignores_dst(spark):
    cases = [
        (date(2026, 10, 3), 26 * 3600 + 1800),
        (date(2026, 10, 3), 2**62),
        (None, 1),
    ]
    scheduled_at = clock.scheduled_datetime(col("day"), col("s"))
    actual = evaluate(spark, "day date, s long", cases, scheduled_at)
    assert actual == [datetime(2026, 10, 4, 2, 30), None, None]


def test_iso_parsing_preserves_local_date(spark):
    iso_strings = [
        "2026-10-07T00:30:00.123456+10:30",
        "2026-10-07T00:30+10:30",
        "2026-10-07 23:30:00,5-0800",
        "20261007T003000Z",
        "2026-10-07T05+09",
    ]
    assert evaluate(
        spark, "v string", iso_strings, instants.parse_iso_timestamp(col("v"))
    ) == [datetime.fromisoformat(iso_string) for iso_string in iso_strings]
    local_dates = evaluate(
        spark, "v string", iso_strings, instants.extract_local_date(col("v"))
    )
    assert set(local_dates) == {date(2026, 10, 7)}


def test_iso_parsing_defaults_to_utc_and_returns_null_for_invalid_input(spark):
    values = [
        "2026-10-07T09:00:00",
        "2026-10-07",
        "2026-02-30T09:00Z",
        "2026-10-07T25:00Z",
        "now",
    ]
    actual = evaluate(spark, "v string", values, instants.parse_iso_timestamp(col("v")))
    assert actual == [utc("2026-10-07 09:00"), utc("2026-10-07"), None, None, None]


def test_format_local_iso_uses_dst_aware_offset(spark):
    timestamps = [utc("2026-10-03 16:29:59.25"), utc("2026-10-03 16:30")]
    actual = evaluate(
        spark, "at timestamp", timestamps, instants.format_local_iso(col("at"), ZONE)
    )
    assert actual == ["2026-10-04T01:59:59.25+09:30", "2026-10-04T03:00:00+10:30"]


def test_zero_missing_and_out_of_range_epochs_are_null(spark):
    actual = evaluate(
        spark, "v long", [86400, 0, None, 2**62], instants.epoch_to_timestamp(col("v"))
    )
    assert actual == [utc("1970-01-02"), None, None, None]


def test_parse_compact_date_requires_valid_eight_digit_date(spark):
    values = [20240229, 20250229, 2026101, 202610101, -2026101]
    actual = evaluate(spark, "v long", values, instants.parse_compact_date(col("v")))
    assert actual == [date(2024, 2, 29), None, None, None, None]


@batch_settings
@given(batch_strategy(st.text("aBzÉéßǆЖж中 '-(2.\t\n", max_size=12)))
def test_title_case_matches_python(spark, names):
    names += ["O'DAL-VALE (2ND)"]
    actual = evaluate(spark, "v string", names, text.title_case(col("v")))
    assert actual == [name.title() for name in names]


@batch_settings
@given(
    batch_strategy(
        st.lists(st.text("a ,\"\\#'\t\ré", max_size=5), min_size=3, max_size=3)
    )
)
def test_csv_records_round_trip(spark, records):
    lines = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        for fields in records:
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting).writerow(fields)
            lines.append(buffer.getvalue().removesuffix("\r\n"))
    parsed = csv_text.parse_record(col("v"), struct_type(a=STRING, b=STRING, c=STRING))
    actual = evaluate(
        spark, "v string", lines, when(csv_text.is_valid_record(col("v"), 3), parsed)
    )
    assert [[*row.values()] for row in actual] == [
        [f or None for f in r] for r in records
    ] * 2


def test_detects_malformed_csv_lines(spark):
    lines = [
        "a",
        "a,b,c",
        'a,"b',
        'a,b"c',
        'a,"b"c',
        'a, "b"',
        'a,"' + 'x""' * 100_000 + '"',
    ]
    actual = evaluate(spark, "v string", lines, csv_text.is_valid_record(col("v"), 2))
    assert actual == [False] * 6 + [True]


def test_fingerprint_ignores_order_but_not_duplicates(spark):
    groups = {"ab": "ab", "ba": "ba", "aab": "aab", "aaab": "aaab"}
    df = create_df(
        spark, "name string, v string", [(n, v) for n, vs in groups.items() for v in vs]
    )
    fingerprints = dict(df.groupBy("name").agg(text.fingerprint("v")).collect())
    assert (
        fingerprints["ab"] == fingerprints["ba"]
        and len(set(fingerprints.values())) == 3
    )
