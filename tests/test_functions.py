import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from basketflow.functions import (
    calendar_columns,
    clean_text,
    date_key,
    days_between,
    hours_between,
    safe_ratio,
    status_flags,
    sum_or_zero,
    try_date,
    try_decimal,
    try_int,
    try_money,
    try_small_int,
    try_timestamp,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_strips_spaces_only(spark):
    assert one_column(spark, [" a ", "  ", "\ta", None, "a  b"], clean_text) == ["a", None, "\ta", None, "a  b"]


def test_try_int(spark):
    values = ["01037", " 7 ", "1.5", "", "2147483648", "+3", "-0", "1,250", "12kg", None, "x"]
    assert one_column(spark, values, try_int) == [1037, 7, None, None, None, 3, 0, None, None, None, None]


def test_try_small_int_range(spark):
    assert one_column(spark, ["200", "256", "-1", "0", "4.0"], try_small_int) == [200, None, None, 0, None]


def test_try_money_rounds_half_away_from_zero(spark):
    values = ["1.005", "-1.005", "1,5", "", "12,90", "R$ 45.00", "1e2", " 3.10 ", "n/a"]
    expected = [Decimal("1.01"), Decimal("-1.01"), None, None, None, None, Decimal("100.00"), Decimal("3.10"), None]
    assert one_column(spark, values, try_money) == expected


def test_try_decimal_coordinates(spark):
    got = one_column(spark, ["-23.54562128115268", "1000", "120.5"], lambda c: try_decimal(c, 10, 7))
    assert got == [Decimal("-23.5456213"), None, Decimal("120.5000000")]


def test_try_timestamp_rounds_and_validates(spark):
    values = [
        "2018-01-01 10:00:00.6", "2018-01-01 10:00:00.4", "2018-01-01 23:59:59.5", "2018-02-30 10:00:00",
        "01/02/2018", "n/a", "2018-01-02", "2018-01-01 24:00:00", "",
    ]
    expected = [
        dt.datetime(2018, 1, 1, 10, 0, 1), dt.datetime(2018, 1, 1, 10, 0, 0), dt.datetime(2018, 1, 2, 0, 0, 0),
        None, None, None, dt.datetime(2018, 1, 2), None, None,
    ]
    assert one_column(spark, values, try_timestamp) == expected


def test_times_are_matched_by_one_pattern_each(spark):
    # Matching takes most of the time of typing a feed. Both branches of the rounding hold the match; one of them runs.
    for parse, matches in ((try_timestamp, 2), (try_date, 1)):
        assert str(parse("v")).count("[0-9]{4}-") == matches


def test_try_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = one_column(spark, ["2017-10-15 00:30:00.4"], try_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2017, 10, 15, 0, 30, 0)]


def test_try_date(spark):
    got = one_column(spark, ["2018-01-02 00:00:00", "2018-02-30", "01/02/2018", "2018-01-02 23:59:59.9"], try_date)
    assert got == [dt.date(2018, 1, 2), None, None, dt.date(2018, 1, 2)]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 7),)], "d date")
    row = df.select(*calendar_columns("d")).first()
    assert row["date_key"] == 20180107
    assert (row["day_of_week"], row["day_name"], row["month_name"], row["is_weekend"]) == (7, "Sunday", "January", True)
    sunday_start = df.select(*calendar_columns("d", week_start="sunday")).first()
    assert sunday_start["day_of_week"] == 1


def test_date_key_keeps_null(spark):
    assert one_column(spark, [None], date_key, "timestamp_ntz") == [None]


def test_boundary_counts(spark):
    rows = [
        (dt.datetime(2018, 1, 1, 23, 59, 59), dt.datetime(2018, 1, 2, 0, 0, 0)),
        (dt.datetime(2018, 1, 1, 10, 59, 59), dt.datetime(2018, 1, 1, 11, 0, 0)),
        (dt.datetime(2018, 1, 1, 11, 0, 0), dt.datetime(2018, 1, 1, 10, 59, 59)),
        (dt.datetime(2018, 1, 1, 23, 30, 0), dt.datetime(2018, 1, 2, 0, 10, 0)),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [tuple(r) for r in df.select(days_between("a", "b"), hours_between("a", "b")).collect()]
    assert got == [(1, 1), (0, 1), (0, -1), (1, 1)]


def test_status_flags(spark):
    df = spark.createDataFrame([("delivered",), ("unavailable",), ("shipped",), (None,), ("Canceled",)], "s string")
    completed, canceled = status_flags("s")
    got = [tuple(r) for r in df.select(completed, canceled).collect()]
    assert got == [(True, False), (False, True), (False, False), (False, False), (False, True)]


def test_sum_or_zero_and_ratio(spark):
    df = spark.createDataFrame([(None, None, Decimal("10.01"), 2)], "a decimal(18,2), b decimal(18,2), n decimal(18,2), d int")
    row = df.select(sum_or_zero("a", "b").alias("s"), safe_ratio("n", "d").alias("r"), safe_ratio("n", F.lit(0)).alias("z")).first()
    assert row["s"] == 0 and row["r"] == Decimal("5.01") and row["z"] is None


def test_text_with_a_final_line_break_is_no_number_or_time(spark):
    from basketflow.functions.parsing import try_decimal, try_int, try_timestamp

    rows = spark.createDataFrame([("12\n", "1.5\r", "2021-03-01 10:00:00\n")], "i string, d string, t string")
    assert tuple(rows.select(try_int("i"), try_decimal("d", 18, 2), try_timestamp("t")).first()) == (None, None, None)


def test_ratio_is_rounded_once(spark):
    from decimal import Decimal

    from basketflow.functions.measures import safe_ratio

    rows = spark.createDataFrame(
        [(Decimal("5000.01"), 1000003), (Decimal("0.01"), 2), (Decimal("-0.01"), 2), (Decimal("1.00"), 0), (None, 1)],
        "n decimal(18,2), d long",
    )
    assert [r[0] for r in rows.select(safe_ratio("n", "d")).collect()] == [
        Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), None, None
    ]
