"""Column functions on small hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from finpanel.functions import columns as C


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_number(spark):
    vals = ["1,234.5", "12.5%", "-3", "-", "N/A", "", "(12)", "1d", "1_000", "inf",
            " 7 ", "nan", None, ".5", "1e3"]
    got = _one(spark, C.lenient_number, vals)
    assert got == [1234.5, 12.5, -3.0, None, None, None, None, None, None, None,
                   7.0, None, None, 0.5, 1000.0]


def test_period_month_end(spark):
    got = _one(spark, C.period_month_end,
               ["2024/02", "2024.3", "2024/13", "2024/12(P)", " 2023/12 ", "24/12", None])
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 3, 31), None, None,
                   dt.date(2023, 12, 31), None, None]


def test_compact_date(spark):
    got = _one(spark, C.compact_date, ["20240927", "20240230", "2024092", "abcdefgh"])
    assert got == [dt.date(2024, 9, 27), None, None, None]


def test_kr_key_pads_digits_and_never_truncates(spark):
    got = _one(spark, C.normalize_kr_key, ["123", " 000123 ", "A12", "1234567"])
    assert got == ["000123", "000123", "A12", "1234567"]


def test_pad_code_keeps_long_codes(spark):
    assert _one(spark, C.pad_code, ["5", "123456", "1234567"]) == ["000005", "123456", "1234567"]


def test_vendor_symbol(spark):
    assert _one(spark, C.vendor_symbol, [" ab.c ", "GCVT.B", " zq\n"]) == ["AB-C", "GCVT-B", "ZQ"]


def test_period_sort_order(spark):
    labels = ["TTM", "2024Q1", "1st", "2024", "2023Q4"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r[0] for r in df.orderBy(C.period_sort_key(F.col("label"))).collect()]
    assert got == ["2023Q4", "2024", "2024Q1", "1st", "TTM"]


def test_period_label_uses_calendar_quarter(spark):
    df = spark.createDataFrame([("Annual", dt.date(2023, 3, 31)), ("Quarterly", dt.date(2023, 3, 31)),
                                ("Quarterly", dt.date(2024, 12, 28))], "freq string, d date")
    got = [r[0] for r in df.select(C.period_label("freq", "d")).collect()]
    assert got == ["2023", "2023Q1", "2024Q4"]


def test_wall_clock_ignores_session_zone(spark):
    # A daily bar at New York midnight, in winter and in summer time.
    rows = [(dt.datetime(2024, 1, 2, 5, 0, tzinfo=dt.timezone.utc), "America/New_York"),
            (dt.datetime(2024, 7, 2, 4, 0, tzinfo=dt.timezone.utc), "America/New_York"),
            (dt.datetime(2024, 7, 2, 5, 0, tzinfo=dt.timezone.utc), "America/Chicago")]
    df = spark.createDataFrame(rows, "ts timestamp, tz string")
    want = [dt.datetime(2024, 1, 2), dt.datetime(2024, 7, 2), dt.datetime(2024, 7, 2)]
    for zone in ["UTC", "Asia/Seoul", "America/Los_Angeles"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r[0] for r in df.select(C.wall_clock("ts", "tz")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == want, zone
