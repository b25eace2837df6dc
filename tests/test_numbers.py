from decimal import Decimal

from vetrina.functions.dates import parse_ymd
from vetrina.functions.numbers import parse_flag, parse_price, parse_stars


def test_price_forms(spark):
    cases = {"1.299,00": Decimal("1299.00"), "1.299,": Decimal("1299.00"), "31,99": Decimal("31.99"),
             "1.299": Decimal("1299.00"), "96.6": Decimal("96.60"), "99.99": Decimal("99.99"),
             " 53 ": Decimal("53.00"), "Null": None, "143,99 €": None, "abc": None, None: None,
             "12345678901": None, "1234567890": Decimal("1234567890.00"), "1.2345": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", parse_price("t").alias("p")).collect()}
    assert got == cases


def test_stars_and_flags(spark):
    cases = {"4,5": Decimal("4.5"), "5,0": Decimal("5.0"), "4.5": Decimal("4.5"), "Null": None,
             "4.0 out of 5 stars": None, "6,0": None, "4,55": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["s"] for r in df.select("t", parse_stars("t").alias("s")).collect()}
    assert got == cases
    flags = spark.createDataFrame([("True",), ("False",), ("true",), (None,)], "t string")
    assert [r[0] for r in flags.select(parse_flag("t")).collect()] == [True, False, None, None]


def test_panel_dates(spark):
    import datetime as dt

    cases = {"2020-04-27": dt.date(2020, 4, 27), " 2020-04-27 ": dt.date(2020, 4, 27),
             "2020-4-27": dt.date(2020, 4, 27), "27/04/2020": None, "": None, "2020-02-30": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r["t"]: r["d"] for r in df.select("t", parse_ymd("t").alias("d")).collect()} == cases
