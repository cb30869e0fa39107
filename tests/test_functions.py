import datetime as dt

from pyspark.sql import functions as F

from cardwatch.functions import amount_castable, clean_amount, full_name, parse_feed_timestamp, to_amount


def test_clean_amounts(spark):
    rows = [("1 046,40",), ("-12,50 RUB",), ("1.234,56",), (None,), ("",), ("7",)]
    df = spark.createDataFrame(rows, "raw string")
    got = df.select("raw", clean_amount("raw").alias("c"), to_amount("raw").alias("a"), amount_castable("raw").alias("ok")).collect()
    out = {r["raw"]: (r["c"], None if r["a"] is None else str(r["a"]), r["ok"]) for r in got}
    assert out["1 046,40"] == ("1046.40", "1046.40", True)
    assert out["-12,50 RUB"] == ("12.50", "12.50", True)
    assert out["1.234,56"] == ("1.234.56", None, False)
    assert out[None] == (None, None, True)
    assert out[""] == ("", None, False)
    assert out["7"] == ("7", "7.00", True)


def test_full_name_keeps_spaces(spark):
    df = spark.createDataFrame([("Doe", "Sam", None), (None, "Sam", "X"), ("a ", "b", "c")], "l string, f string, p string")
    assert [r[0] for r in df.select(full_name("l", "f", "p")).collect()] == ["Doe Sam ", " Sam X", "a  b c"]


def test_feed_timestamp(spark):
    rows = [("2026-03-01 10:00:00",), ("2026-02-30 10:00:00",), ("01.03.2026 10:00",), ("2026-03-01 24:00:00",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_feed_timestamp("s")).collect()]
    assert got == [dt.datetime(2026, 3, 1, 10), None, None, None, None]
    assert dict(spark.createDataFrame(rows, "s string").select(parse_feed_timestamp("s").alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_trim_only_spaces(spark):
    from cardwatch.functions import trim_key

    got = spark.createDataFrame([(" 9990 0001 ",), ("9990\t",)], "s string").select(trim_key("s")).collect()
    assert [r[0] for r in got] == ["9990 0001", "9990\t"]
    assert F is not None
