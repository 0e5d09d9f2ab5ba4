"""Tests for null token handling, number and date parsing, and header normalization."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import parse_ts, table
from tests.compare import collect_rows
from tillroll import clear_null_tokens, coerce_dates, normalize_headers
from tillroll.functions import parsing
from tillroll.functions.headers import normalize_name_array, normalize_names

VALID_NUMBERS = {
    "12": 12.0,
    " -3.50 ": -3.5,
    "+.5": 0.5,
    "7.": 7.0,
    "3.6E+01": 36.0,
    "1e-2": 0.01,
    "1e999": math.inf,
}
INVALID_NUMBERS = [
    "$1,204.50",
    "12,50",
    "1.2.3",
    "(15)",
    "-",
    ".",
    "e5",
    "1e",
    "1 2",
    "5f",
    "5d",
    "0x10",
    "1_000",
    "Infinity",
    "inf",
    "NaN",
    "\t5",
    "5\n",
    "5\N{NO-BREAK SPACE}",
    "٣",
    "",
    None,
]
VALID_DATES = {
    "2025-01-05": "2025-01-05",
    "  2025-01-05 ": "2025-01-05",
    "2025-01-05 07:08": "2025-01-05 07:08",
    "2025-01-05T07:08Z": "2025-01-05 07:08",
    "2025-01-31T23:30:00-05:00": "2025-01-31 23:30",
    "2025-01-31 23:59:59.123456+23:00": "2025-01-31 23:59:59.123456",
    "2025-01-05T07:08:09.5": "2025-01-05 07:08:09.500",
    "2025-03-09 02:30:00": "2025-03-09 02:30",
    "2024-02-29": "2024-02-29",
    "0001-01-01": "0001-01-01",
    "01/02/2025": "2025-01-02",
    "1/2/99": "2099-01-02",
    "1/2/25 9:05": "2025-01-02 09:05",
    " 12/31/2025 23:59:59 ": "2025-12-31 23:59:59",
}
INVALID_DATES = [
    "2025-02-30",
    "2023-02-29",
    "2025-13-01",
    "0000-01-01",
    "2025-1-5",
    "2025-01",
    "2025",
    "2025-01-05Z",
    "2025-01-05T",
    "2025-01-05 7:08",
    "2025-01-05 24:00",
    "2025-01-05 10:60",
    "2025-01-05 23:59:60",
    "2025-01-05 07:08:09.1234567",
    "2025-01-05 07:08:09.",
    "2025-01-05T07:08+0500",
    "2025-01-05\n",
    "13/1/2025",
    "00/00/0000",
    "1/2/025",
    "1/2/2025T10:00",
    "1/2/2025 10:00 PM",
    "14.03.2024",
    "45000",
    "today",
    "epoch",
    "",
    None,
]


def apply_parser(spark, parser, texts) -> dict:
    df = table(spark, "text string", [(text,) for text in texts])
    return dict(collect_rows(df.select("text", parser(F.col("text")))))


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    expected = VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS)
    assert apply_parser(spark, parsing.parse_number, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_parse_timestamp_preserves_local_time_in_any_session_time_zone(
    spark, set_conf, zone
):
    set_conf("spark.sql.session.timeZone", zone)
    expected = {text: parse_ts(ts) for text, ts in VALID_DATES.items()} | dict.fromkeys(
        INVALID_DATES
    )
    assert apply_parser(spark, parsing.parse_timestamp, expected) == expected


def test_fuzzed_dates_match_python_reference(spark):
    # Generate synthetic inputs by replacing or removing random characters in valid dates.
    rng, texts = random.Random(1), set()
    for _ in range(5000):
        characters = list(
            rng.choice([text for text in VALID_DATES if text[-6] not in "+-"])
        )
        for _ in range(rng.randint(1, 2)):
            characters[rng.randrange(len(characters))] = rng.choice(
                [*"0123456789/:. TZ", ""]
            )
        texts.add("".join(characters))
    expected = {text: brute_force.timestamp(text) for text in texts}
    assert apply_parser(spark, parsing.parse_timestamp, texts) == expected


def test_custom_date_formats_take_precedence(spark):
    expected = {
        "03/04/2025": parse_ts("2025-04-03"),
        "09.03.2025 02:30": parse_ts("2025-03-09 02:30"),
        "2025-01-05": parse_ts("2025-01-05"),
        "junk": None,
    }
    formats = ["d/M/yyyy", "dd.MM.yyyy HH:mm"]
    assert (
        apply_parser(
            spark, lambda text: parsing.parse_timestamp(text, formats), expected
        )
        == expected
    )


def test_null_tokens_require_exact_case_sensitive_match(spark):
    assert set(parsing.NULL_TOKENS) == brute_force.STR_NA_VALUES
    unchanged = {text: text for text in (" NA", "na", "Null", "NAN", " ", "N/A ")}
    expected = unchanged | dict.fromkeys(parsing.NULL_TOKENS)
    assert apply_parser(spark, parsing.null_if_token, expected) == expected


def test_integers_must_fit_64_bits(spark):
    expected = {
        " +7 ": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "7.0": None,
        "1e3": None,
    }
    assert apply_parser(spark, parsing.parse_integer, expected) == expected


@pytest.mark.parametrize(
    ("unit", "count", "expected"),
    [
        ("s", 1_741_487_400, parse_ts("2025-03-09 02:30")),
        ("ms", -1, parse_ts("1969-12-31 23:59:59.999")),
        ("us", 1_741_487_400_000_001, parse_ts("2025-03-09 02:30:00.000001")),
        ("ns", 1_741_487_400_000_001_999, parse_ts("2025-03-09 02:30:00.000001")),
        ("ms", 2**63 - 1, None),
        ("ms", 253_402_300_800_000, None),
        ("ms", None, None),
    ],
)
def test_converts_epoch_values_to_timestamps(spark, unit, count, expected):
    df = table(spark, "paid long", [(count,)])
    assert collect_rows(coerce_dates(df, epoch_units={"paid": unit})) == [(expected,)]


def test_epoch_options_are_validated(spark):
    df = table(spark, "paid long", [])
    with pytest.raises(ValueError, match="Unknown epoch unit"):
        coerce_dates(df, epoch_units={"paid": "days"})
    with pytest.raises(ValueError, match="Epoch column"):
        coerce_dates(df, epoch_units={"due": "s"})


def test_date_columns_are_detected_by_name_and_type(spark):
    schema = "ship_date string, day string, updated_by string, lifetime_value double, note string"
    df = table(spark, schema, [("1/2/25", "2025-01-03", "kim", 9.5, "2025-01-04")])
    coerced_df = coerce_dates(df, include=["day"], exclude=["updated_by"])
    assert collect_rows(coerced_df) == [
        (parse_ts("2025-01-02"), parse_ts("2025-01-03"), "kim", 9.5, "2025-01-04")
    ]


def test_null_tokens_are_cleared_in_string_columns_only(spark):
    df = table(spark, "`a.b` string, amount double", [("N/A", 1.0), ("North", 2.0)])
    assert collect_rows(clear_null_tokens(df)) == [(None, 1.0), ("North", 2.0)]


@pytest.mark.parametrize(
    ("headers", "names"),
    [
        ([" Sold  On ", "Item #", "Net Sales ($)"], ["sold_on", "item", "net_sales"]),
        (
            ["Région", "OrderID", "備考", "_a__b_"],
            ["région", "orderid", "備考", "a__b"],
        ),
        (
            ["a b", "a.b", "$", "A-B", ""],
            ["a_b", "a_b_2", "column_3", "a_b_3", "column_5"],
        ),
        (["a", "a", "a_2"], ["a", "a_2", "a_2_2"]),
        (["a_2", "a", "a"], ["a_2", "a", "a_3"]),
        (["column_2", "%"], ["column_2", "column_2_2"]),
    ],
)
def test_normalize_headers(spark, headers, names):
    df = spark.range(1).select(*["id"] * len(headers)).toDF(*headers)
    assert normalize_headers(df).columns == names


@given(st.lists(st.text() | st.sampled_from(["a", "A", "a_2", "", "column_1"])))
def test_normalize_names_is_idempotent_and_returns_unique_names(headers):
    names = normalize_names(headers)
    assert names == brute_force.names(headers)
    assert len(set(names)) == len(headers)
    assert normalize_names(names) == names


def test_spark_and_python_header_normalization_match(spark):
    rng = random.Random(2)
    alphabet = "aA_2 .É\N{COMBINING ACUTE ACCENT}İßΣǅⅧⒶ²½備👍\N{NO-BREAK SPACE}\n"
    rows = [
        (
            [
                "".join(rng.choices(alphabet, k=rng.randint(0, 3)))
                for _ in range(rng.randint(0, 12))
            ],
        )
        for _ in range(500)
    ]
    df = table(spark, "header array<string>", rows)
    for header, names in df.select(
        "header", normalize_name_array(F.col("header"))
    ).collect():
        assert names == normalize_names(header)
