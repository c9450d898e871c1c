"""Tests for strict value parsers, shop time zone conversions and text helpers."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import date_sub, lit

from tillhouse.functions import text, values
from tillhouse.functions.clock import ShopClock, age_on


def evaluate(spark, function, inputs, data_type="string"):
    """Apply a column function to each input and return the results keyed by input."""
    columns = [function(lit(value).cast(data_type)) for value in inputs]
    return dict(zip(inputs, spark.range(1).select(*columns).first(), strict=True))


@pytest.mark.parametrize(
    ("reader", "valid", "invalid"),
    [
        (
            values.parse_id,
            {"0": 0, "007": 7, "9" * 18: 10**18 - 1},
            ["", "-1", "+1", " 1", "1\n", "1.0", "１", "1" * 19, None],
        ),
        (
            values.parse_amount,
            {"-0.5": Decimal("-0.50"), "9" * 16 + ".99": Decimal("9" * 16 + ".99")},
            ["n/a", "1.", ".5", "1.005", "1e2", "1" * 17],
        ),
        (
            values.parse_day,
            {
                "2024-02-29 23:59:59": date(2024, 2, 29),
                "1970-01-01 00:00:00": date(1970, 1, 1),
            },
            [
                "2023-02-29 00:00:00",
                "2024-02-20T12:00:00",
                "2024-02-20 12:00:60",
                "2024-02-20",
            ],
        ),
        (
            values.parse_birthday,
            {"1900-01-01": date(1900, 1, 1)},
            ["1899-12-31", "1900-02-29", "1990-1-1", "1990-01-01 "],
        ),
    ],
)
def test_parsers_accept_only_the_exact_format(spark, reader, valid, invalid):
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, reader, expected) == expected


@pytest.mark.parametrize(
    ("zone", "time_text", "instant"),
    [
        ("+08:00", "2020-12-21 21:37:31", 1_608_557_851_000),
        ("+08:00", "1970-01-01 00:00:00", -8 * 3_600_000),
        ("UTC", "2024-03-10 02:30:00", 1_710_037_800_000),
        ("Europe/Paris", "2024-07-01 12:05:00", 1_719_828_300_000),
    ],
)
def test_clock_converts_between_local_time_and_epoch_ms(
    spark, zone, time_text, instant
):
    clock = ShopClock(zone)
    epoch_ms = lit(instant + 999).cast("bigint")
    columns = clock.epoch_ms(lit(time_text)), clock.text(epoch_ms), clock.day(epoch_ms)
    converted_df = spark.range(1).select(*columns)
    assert tuple(converted_df.first()) == (
        instant,
        time_text,
        date.fromisoformat(time_text[:10]),
    )


def test_age_is_truncated_toward_zero(spark):
    day = lit(date(2024, 2, 20))
    ages = {364: 0, 365: 1, -364: 0, -365: -1}
    assert (
        evaluate(spark, lambda days: age_on(day, date_sub(day, days)), ages, "int")
        == ages
    )


def test_words_lowercases_only_ascii_and_preserves_punctuation(spark):
    expected = {
        " Tea　ÉCLAIR,\ttea\r\n": ["tea", "Éclair,", "tea"],
        " ": [],
        "a\xa0b": ["a\xa0b"],
    }
    assert evaluate(spark, text.words, expected) == expected


def test_lower_camel():
    names = ["price", "category3_id", "SKU_NAME"]
    assert [text.lower_camel(name) for name in names] == [
        "price",
        "category3Id",
        "skuName",
    ]


@pytest.mark.parametrize("zone", ["+08:00", "-03:30", "UTC", "GMT+8", "Europe/Paris"])
def test_scalar_and_column_time_conversions_match(spark, zone):
    clock = ShopClock(zone)
    start_ms = clock.start_of(date(2024, 7, 1))
    (formatted,) = spark.range(1).select(clock.text(lit(start_ms))).first()
    assert formatted == clock.text_of(start_ms) == "2024-07-01 00:00:00"
