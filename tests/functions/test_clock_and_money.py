"""Tests for time and money arithmetic. The session time zone is UTC-3:30 and observes DST."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import timestamp_micros

from mortise.functions import clock
from mortise.functions.money import line_amount, line_amount_decimal
from tests.support.frames import collect_tuples


def values(spark, *columns) -> tuple:
    return collect_tuples(spark.range(1).select(*columns))[0]


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_hour_date_and_month_truncation_uses_utc(spark):
    timestamp = clock.timestamp_literal(datetime(2025, 9, 1, 0, 45))
    before_epoch = clock.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 999999))
    assert values(
        spark,
        clock.utc_hour(timestamp),
        clock.utc_date(timestamp),
        clock.utc_month(timestamp),
        clock.utc_date(before_epoch),
    ) == (
        utc_datetime(2025, 9, 1),
        date(2025, 9, 1),
        date(2025, 9, 1),
        date(1969, 12, 31),
    )


def test_add_duration_is_unaffected_by_dst(spark):
    shifted = clock.add_duration(
        clock.timestamp_literal(datetime(2025, 3, 8)), timedelta(hours=72)
    )
    assert values(spark, shifted) == (utc_datetime(2025, 3, 11),)


def test_timestamp_ntz_in_dst_gap_is_interpreted_as_utc(spark):
    in_dst_gap = clock.timestamp_ntz_literal(datetime(2025, 3, 9, 2, 30, 0, 123456))
    as_utc = timestamp_micros(clock.timestamp_ntz_to_micros(in_dst_gap))
    assert values(spark, as_utc) == (utc_datetime(2025, 3, 9, 2, 30, 0, 123456),)


def test_amounts_do_not_overflow(spark):
    lines_df = spark.createDataFrame(
        [(2**31 - 1, 2**32, 2**63 - 1)],
        "qty int, unit_price_cents bigint, absurd bigint",
    )
    assert collect_tuples(
        lines_df.select(line_amount(), line_amount_decimal(price="absurd"))
    ) == [((2**31 - 1) * 2**32, (2**31 - 1) * (2**63 - 1))]
