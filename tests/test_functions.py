
from reelmine.functions.text import _java_double, java_double_text, utf16_key
from reelmine.functions.time import period_of_epoch


def test_java_double_layout():
    cases = {
        1.0: "1.0", 3.0: "3.0", 2 / 3: "0.6666666666666666", 10 / 3: "3.3333333333333335",
        1e-4: "1.0E-4", 0.001: "0.001", 9.999e-4: "9.999E-4", 1e7: "1.0E7", 1234567.0: "1234567.0",
        8.41e21: "8.41E21", -0.5: "-0.5", 0.0: "0.0",
    }
    for v, want in cases.items():
        assert _java_double(v) == want, v


def test_java_double_reads_back_and_is_short(spark):
    vals = [1 / 7, 2 / 3, 0.1 + 0.2, 123.456, 5e-324, 1e-3 / 3]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    out = [r[0] for r in df.select(java_double_text("v")).collect()]
    assert out[-1] is None
    for v, s in zip(vals, out):
        assert float(s) == v
        assert "." in s


def test_period_boundaries_utc_and_zone(spark):
    # New Year 2004 UTC starts the 2004 period; in New York it is still 2003.
    df = spark.createDataFrame([(1072915199,), (1072915200,)], "e bigint")
    utc = [r[0] for r in df.select(period_of_epoch("e")).collect()]
    ny = [r[0] for r in df.select(period_of_epoch("e", tz="America/New_York")).collect()]
    assert utc == [2001, 2004]
    assert ny == [2001, 2001]


def test_period_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1072915200,)], "e bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(period_of_epoch("e")).first()[0] == 2004
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_utf16_order_puts_quote_first(spark):
    df = spark.createDataFrame([("Alpha",), ('"Zeta, The"',), ("alpha",)], "t string")
    got = [r[0] for r in df.orderBy(utf16_key("t")).collect()]
    assert got == ['"Zeta, The"', "Alpha", "alpha"]


def test_epoch_out_of_range_has_no_period(spark):
    df = spark.createDataFrame([(99999999999999,)], "e bigint")
    assert df.select(period_of_epoch("e")).first()[0] is None
