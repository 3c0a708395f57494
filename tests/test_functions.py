"""Tests for column expressions. The malformed input strings are synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df
from tillhouse import clock, sales
from tillhouse.functions import csv_text, parsing
from tillhouse.functions.conditions import differs
from tillhouse.functions.dates import calendar_parts, utc_date
from tillhouse.session import temporary_settings

TEXT_CASES = {
    parsing.to_int: {
        **{
            "12": 12,
            "12.7": 12,
            "-3.9": -3,
            ".5": 0,
            "-.5": 0,
            "5.": 5,
            " 7 ": 7,
            "+8": 8,
        },
        **{
            "007": 7,
            "2147483647.9": 2**31 - 1,
            "-2147483648": -(2**31),
            "0." + "9" * 30: 0,
        },
        **dict.fromkeys(
            [None, "", " ", ".", "-", "abc", "1e3", "NaN", "1,000", "1.2.3", "1 2"]
        ),
        **dict.fromkeys(["2147483648", "9" * 40, "\t7", "7\n", "$7", "٣", "--1"]),
    },
    parsing.to_id: {
        **{"2": 2, "02": 2, " 2 ": 2, "0": 0, "9223372036854775807": 2**63 - 1},
        **dict.fromkeys([None, "", "two", "2.0", "\t2", "9223372036854775808"]),
    },
    parsing.parse_mixed_date: {
        **dict.fromkeys(["03-04-2023", "4/3/2023", "04/03/2023"], date(2023, 4, 3)),
        **{"2/29/2024": date(2024, 2, 29), "31-12-1970": date(1970, 12, 31)},
        **dict.fromkeys(
            [None, "", "today", "31-02-2023", "2/29/2023", "13/1/2023", "01-01-0000"]
        ),
        **dict.fromkeys(
            ["2023-04-03", "3-4-2023", "4/3/23", " 4/3/2023", "4/3/2023 10:00"]
        ),
    },
    parsing.standardize_text: {
        **{" toys ": "TOYS", "Toys\t": "TOYS\t", "\xa0a": "\xa0A", "straße": "STRASSE"},
        **{"  ": "", None: None},
    },
    csv_text.split_fields: {
        "a,, b": ["a", "", " b"],
        '"a,b",c,': ["a,b", "c", ""],
        '"say ""hi""",""': ['say "hi"', ""],
        'a,"never, closed': ["a", "never, closed"],
    },
    csv_text.field_count: {
        "": 1,
        "a,b,": 3,
        '"a,b",c': 2,
        'a,"b,c,d': 2,
        '"' + "x," * 9000: 1,
    },
    csv_text.header_names: {
        ' Transaction ID ,"Age/Group",Age  Group': [
            "transaction_id",
            "age_group",
            "age__group",
        ],
        "  ": [],
        None: [],
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_parsing_is_independent_of_ansi_mode(spark, function, ansi):
    cases = TEXT_CASES[function]
    df = make_df(spark, [(text,) for text in cases], "text string").repartition(2)
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(df.select("text", function(F.col("text"))).collect()) == cases


@pytest.mark.parametrize("icu", ["true", "false"])
def test_standardize_text_is_independent_of_icu_case_mappings(spark, icu):
    labels = ["électronique", "straße", "ǆep", "ὀδός", "ıi", "ﬁne", "игрушки", "玩具"]
    df = make_df(spark, [(label,) for label in labels], "text string").repartition(2)
    with temporary_settings(spark, {"spark.sql.icu.caseMappings.enabled": icu}):
        actual = df.select("text", parsing.standardize_text(F.col("text"))).collect()
    assert dict(actual) == {label: label.upper() for label in labels}


def test_band_lower_bounds_are_inclusive(spark):
    amounts = [(value, value) for value in (99, 100, 499, 500, 999, 1000, None)]
    df = make_df(spark, amounts, "price_per_unit int, total_amount int")
    bands, sale_types = zip(
        *df.select(*sales.classification_columns().values()).collect(), strict=True
    )
    assert bands == ("LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "HIGH", "LOW")
    assert [
        index
        for index, sale_type in enumerate(sale_types)
        if sale_type == "BULK_PURCHASE"
    ] == [5]


def test_null_differs_from_a_value_only_if_null_safe(spark):
    df = make_df(spark, [(1, 1), (1, 2), (1, None), (None, None)], "old int, new int")
    conditions = [
        differs(F.col("old"), F.col("new"), null_safe=null_safe)
        for null_safe in (True, False)
    ]
    actual = list(map(tuple, df.select(*conditions).collect()))
    assert actual == [(False, False), (True, True), (True, False), (False, False)]


def test_utc_date_ignores_session_timezone(spark):
    timestamps = [
        datetime(2023, 12, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 20, tzinfo=UTC),
    ]
    df = make_df(spark, [(ts,) for ts in timestamps], "time timestamp")
    assert [day for (day,) in df.select(utc_date("time")).collect()] == [
        ts.date() for ts in timestamps
    ]


def test_calendar_parts(spark):
    df = make_df(spark, [(date(2023, 4, 1),), (None,)], "day date")
    parts = df.select(*calendar_parts("day").values()).collect()
    assert list(map(tuple, parts)) == [(2023, 4, 1, 2), (None, None, None, None)]


def test_run_timestamps_are_normalized_to_utc():
    midnight = datetime(2024, 1, 1, tzinfo=UTC)
    assert clock.to_utc(midnight.replace(tzinfo=None)) == midnight
    assert clock.to_utc(midnight.astimezone(timezone(-timedelta(hours=5)))).day == 1
    assert abs(clock.to_utc(None) - datetime.now(UTC)) < timedelta(minutes=1)
    ts_with_micros = midnight + timedelta(microseconds=1)
    assert clock.from_micros(clock.to_micros(ts_with_micros)) == ts_with_micros
