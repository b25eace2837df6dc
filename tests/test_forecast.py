import datetime as dt
import math
from pyspark.sql import functions as F
from vetrina.operators import panel as pn


def test_lag_partitionings_differ(spark):
    rows = [(1, "A", "2020-04-26", 10.0), (2, "B", "2020-04-26", 100.0), (3, "A", "2020-04-27", 13.0),
            (4, "B", "2020-04-27", 104.0)]
    df = spark.createDataFrame(rows, "Id bigint, Country_Region string, Date string, TargetValue double") \
        .select("Id", F.lit(None).cast("string").alias("County"), F.lit(None).cast("string").alias("Province_State"),
                "Country_Region", F.lit("ConfirmedCases").alias("Target"), "TargetValue",
                F.to_date("Date").alias("day"))
    by_series = {r["Id"]: r["PreviousDay"] for r in pn.lag_by_series(df).collect()}
    by_target = {r["Id"]: r["PreviousDay"] for r in pn.lag_by_target(df).collect()}
    assert by_series == {1: None, 2: None, 3: 10.0, 4: 100.0}
    assert by_target == {1: None, 2: 10.0, 3: 100.0, 4: 13.0}
    test = pn.lag_by_series(df).where(F.col("day") >= dt.date(2020, 4, 27))
    m = pn.error_metrics(test, "TargetValue", "PreviousDay").first()
    assert m["n"] == 2 and abs(m["mae"] - 3.5) < 1e-9 and abs(m["rmse"] - 3.535534) < 1e-6
