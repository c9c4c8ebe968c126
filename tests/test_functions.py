"""Tests for parsers and other column expressions, with synthetic input and hand-written results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from tierhouse.functions import dates, parsing, text, web
from tierhouse.schemas import COORDINATE, DIM_DATE
from tierhouse.session import create_literal_df

CASES = {
    "integer": (
        parsing.as_int,
        {" 12 ": 12, "+5": 5, "-007": -7, "": 0, "  ": 0, "2147483647": 2147483647},
        ["1.0", "x", "2147483648", "\t5", "5\n", "1 2", "+", "٣", None],
    ),
    "id": (
        parsing.as_id,
        {"5000000000": 5_000_000_000, "": 0},
        ["9223372036854775808", None],
    ),
    "hour": (
        parsing.as_hour,
        {"0": 0, "200": 200, "255": 255, "": 0},
        ["256", "-1", "x", None],
    ),
    "flag": (
        parsing.as_flag,
        {"1": True, " TRUE ": True, "-2": True, "0": False, "False": False, "": False},
        ["yes", "t", "99999999999", None],
    ),
    "amount": (
        parsing.as_decimal,
        {
            "199.9900055": Decimal("199.99"),
            "1.005": Decimal("1.01"),
            "-1,005": Decimal("-1.01"),
            " .5 ": Decimal("0.50"),
            "5.": Decimal("5.00"),
        },
        ["", ".", "1e2", "1,234.56", "1.234.56", "9" * 17, "NaN", None],
    ),
    "coordinate": (
        partial(parsing.as_decimal, target=COORDINATE),
        {"18,2514534": Decimal("18.251453"), "-66.0370565": Decimal("-66.037057")},
        ["1000.5"],
    ),
    "time": (
        parsing.as_time,
        {
            " 9/1/2017 6:00 ": datetime(2017, 9, 1, 6),
            "02/03/2016": datetime(2016, 2, 3),
            "3/11/2018 2:30": datetime(2018, 3, 11, 2, 30),
            "12/31/9999 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
            "1/1/1753": datetime(1753, 1, 1),
        },
        [
            "2/30/2018",
            "13/1/2018",
            "1/1/2018 24:00",
            "1/1/2018 1:00:60",
            "1/1/2018  1:00",
        ]
        + ["12/31/1752", "1/1/18", "1/1/2018 1:00 PM", "2018-01-01", "", None],
    ),
    "masked email": (
        text.masked_email,
        {
            " Ann@X.example ": "***@x.example",
            "***@x.example": "***@x.example",
            "***": "***",
        }
        | dict.fromkeys(["", "ann", "@x", "ann@", "a@b@c"], "***"),
        [None],
    ),
    "folded": (text.folded, {" CAFÉ ": "café", "\tA ": "\ta ", " ": ""}, [None]),
    "cart event": (
        web.is_cart_event,
        {" /p/cart ": True, "/p/CART": False, "/p/cart/": False, None: False},
        [],
    ),
    "lenient ip rule": (
        web.is_invalid_ip,
        dict.fromkeys(
            ["256.0.0.1", "1.2.3.999", "1.2.3", "9.1.2.3.4", "x.2.3.4", ".2.3.4"], True
        )
        | dict.fromkeys(["255.255.255.255", "1.x.3.4", "10..3.4", "-1.2.3.4"], False)
        | {None: True},
        [],
    ),
    "strict ip rule": (
        web.is_well_formed_ip,
        dict.fromkeys(["0.0.0.0", "255.249.199.009"], True)
        | dict.fromkeys(
            ["256.0.0.1", "1.x.3.4", "0001.2.3.4", " 1.2.3.4", "1.2.3.4\n"], False
        )
        | {None: False},
        [],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", CASES)
def test_expression_returns_expected_values(spark, case, ansi):
    function, expected_by_input, invalid_inputs = CASES[case]
    expected = expected_by_input | dict.fromkeys(invalid_inputs)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = create_literal_df(
            spark, ({"raw": raw} for raw in expected), "raw string"
        )
        assert dict(input_df.select("raw", function("raw")).collect()) == expected


def test_calendar_covers_all_dates_and_matches_schema(spark):
    calendar_df = dates.calendar(spark)
    days = {row.date_key: row for row in calendar_df.collect()}
    assert calendar_df.schema.simpleString() == DIM_DATE.schema.simpleString()
    assert len(days) == 1461
    assert days[20160101].full_date == date(2016, 1, 1)
    assert days[20160101][2:] == (2016, 1, 1, "January", 53, 1, 6, "Friday", False)
    assert days[20181231].week_of_year == 1
    assert days[20181230].is_weekend and days[20181230].day_of_week == 1


def test_calendar_includes_date_skipped_by_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        (day,) = dates.calendar(spark, date(2011, 12, 30), date(2011, 12, 30)).collect()
    assert (day.date_key, day.day_name) == (20111230, "Friday")


def test_is_calendar_key_accepts_only_valid_dates_in_range(spark):
    valid_keys = [20150101, 20160229, 20181231]
    keys = [*valid_keys, 20170229, 20171301, 20170100, 20141231, 20190101, -1, None]
    df = create_literal_df(spark, ({"key": key} for key in keys), "key int")
    assert [
        row.key for row in df.filter(dates.is_calendar_key("key")).collect()
    ] == valid_keys


def test_timestamp_differences_ignore_daylight_saving(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ'2018-03-11 01:30' AS a, TIMESTAMP_NTZ'2018-03-11 03:30:00.5' AS b"
    )
    bucket_diff = dates.time_bucket("b", 30) - dates.time_bucket("a", 30)
    seconds = dates.seconds_between(F.col("a"), F.col("b"))
    assert tuple(df.select(seconds, bucket_diff).first()) == (Decimal("7200.5"), 4)
