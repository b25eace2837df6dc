"""The daily panel: current record versions, dates, lags, totals, gaps and roll-ups.

A series is one place and measure: ``Country_Region``, ``Province_State``, ``County`` and
``Target``, nulls matching nulls.  Windows are always partitioned by the full series key, so a
task holds one place's few hundred days, never a whole measure or country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetrina.functions.dates import parse_ymd
from vetrina.functions.text import utc_day
from vetrina.operators.ordering import previous_row

PANEL_COLUMNS = ["Id", "County", "Province_State", "Country_Region", "Population", "Weight", "Date",
                 "Target", "TargetValue", "Loaded_At"]
SERIES = ["Country_Region", "Province_State", "County", "Target"]
STRING_COLUMNS = ["County", "Province_State", "Country_Region", "Date", "Target"]
DEFAULT_CUTOFF = "2020-04-27"
DAY_ORIGIN = "2020-01-23"


def apply_revisions(panel: DataFrame) -> DataFrame:
    """One row per Id: the latest loaded version, plus the number of distinct load times.

    An aggregation by Id (max over the load time) with map-side partial aggregation.
    """
    latest = F.max_by(F.struct(*PANEL_COLUMNS), F.col("Loaded_At"))
    agg = panel.groupBy("Id").agg(latest.alias("_r"), F.count_distinct("Loaded_At").alias("versions"))
    return agg.select(*[F.col(f"_r.{c}").alias(c) for c in PANEL_COLUMNS], "versions")


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", parse_ymd("Date"))


def current_records(panel: DataFrame) -> DataFrame:
    """Current versions whose date text parses to a day."""
    return with_day(apply_revisions(panel)).where(F.col("day").isNotNull())


def fill_missing_text(panel: DataFrame, marker: str = "na") -> DataFrame:
    """Nulls in the string columns become ``marker``; numbers and timestamps keep their nulls."""
    return panel.na.fill(marker, subset=[c for c in STRING_COLUMNS if c in panel.columns])


def lag_by_series(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """PreviousDay and prev_day: the value and day of the preceding row of the same series,
    ordered by day then Id (missing days are not filled)."""
    w = Window.partitionBy(*SERIES).orderBy("day", "Id")
    out = records.withColumn("PreviousDay", F.lag("TargetValue").over(w)).withColumn("prev_day", F.lag("day").over(w))
    cols = ["Id", *SERIES, "day", "TargetValue", "PreviousDay", "prev_day"] + list(keep or [])
    return out.select(*cols)


def known_before(targets: DataFrame, panel: DataFrame) -> DataFrame:
    """Add to each target row the last value of its series that was loaded when the row's day began (UTC).

    ``known_day`` and ``known_value`` come from the series' last record, by day, then Id, with an
    earlier day and a value, in the version loaded last before that midnight; rows without one are
    left out.  A series has a few hundred records, so its versions fit in one array.
    """
    versions = with_day(panel.dropDuplicates(["Id", "Loaded_At"]))
    following = F.lead("Loaded_At").over(Window.partitionBy("Id").orderBy("Loaded_At"))
    versions = versions.withColumn("until", F.coalesce(utc_day(following), F.lit("9999-12-31").cast("date")))
    versions = versions.where(F.col("day").isNotNull() & F.col("TargetValue").isNotNull())
    # A version answers for the days that begin after it was loaded and not after the next one was.
    version = F.struct("day", "Id", "TargetValue", utc_day("Loaded_At").alias("loaded"), "until")
    rows = targets.select(*SERIES, F.struct(*[c for c in targets.columns if c not in SERIES]).alias("_target"))
    both = rows.unionByName(versions.select(*SERIES, version.alias("_version")), allowMissingColumns=True)
    series = both.groupBy(*SERIES).agg(F.collect_list("_target").alias("_targets"),
                                       F.sort_array(F.collect_list("_version"), asc=False).alias("_versions"))

    def last_known(target: Column) -> Column:
        day = target["day"]
        return F.get(F.filter("_versions", lambda v: (v["day"] < day) & (v["loaded"] < day) & (day <= v["until"])), F.lit(0))

    found = F.transform("_targets", lambda target: F.struct(target.alias("target"), last_known(target).alias("known")))
    out = series.select(*SERIES, F.explode(found).alias("_found")).where(F.col("_found.known").isNotNull())
    return out.select(*SERIES, "_found.target.*", F.col("_found.known.day").alias("known_day"),
                      F.col("_found.known.TargetValue").alias("known_value"))


def lag_by_target(records: DataFrame) -> DataFrame:
    """The previous row of the same Target across all places, ordered by day then Id.

    All places of a measure form one sequence, which a window would hold in one task.  Rows
    are instead numbered in (Target, day, Id) order with a distributed sort, and each row is
    joined to the row numbered one before it in the same Target.
    """
    out = previous_row(records, ["Target"], [F.col("day").asc(), F.col("Id").asc()],
                       {"TargetValue": "PreviousDay", "day": "prev_day"})
    return out.select("Id", *SERIES, "day", "TargetValue", "PreviousDay", "prev_day")


def temporal_split(records: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> Column:
    """'train' before the cutoff day, 'test' from it on, null without a day."""
    c = F.lit(cutoff).cast("date")
    return F.when(F.col("day") < c, "train").when(F.col("day") >= c, "test")


def daily_totals(records: DataFrame) -> DataFrame:
    """Per country, measure and day: total of non-null values, records and null values."""
    return records.groupBy("Country_Region", "Target", "day").agg(
        F.coalesce(F.sum("TargetValue"), F.lit(0.0)).alias("total"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("TargetValue").isNull()).alias("null_values"),
    )


def series_gaps(records: DataFrame) -> DataFrame:
    """Series with missing days between their first and last day, and those days."""
    per = records.groupBy(*SERIES).agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                       F.collect_set("day").alias("_days"))
    missing = F.array_except(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY")), F.col("_days"))
    out = per.select(*SERIES, "first_day", "last_day", F.size("_days").cast("int").alias("days_present"),
                     missing.alias("missing_days"))
    return out.where(F.size("missing_days") > 0)


def error_metrics(df: DataFrame, label: str, prediction: str, by: list | None = None) -> DataFrame:
    """n, mean absolute error and root mean squared error, overall or per group."""
    diff = F.col(label) - F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(F.abs(diff)).alias("mae"), F.sqrt(F.avg(diff * diff)).alias("rmse")]
    return df.groupBy(*(by or [])).agg(*aggs)


def geo_rollup(records: DataFrame) -> DataFrame:
    """Totals per Target and day at province, country and whole-panel level, in one pass."""
    sets = [[F.col("Target"), F.col("day"), F.col("Country_Region"), F.col("Province_State")],
            [F.col("Target"), F.col("day"), F.col("Country_Region")],
            [F.col("Target"), F.col("day")]]
    agg = records.groupingSets(sets, "Target", "day", "Country_Region", "Province_State").agg(
        F.coalesce(F.sum("TargetValue"), F.lit(0.0)).alias("total"),
        F.count(F.lit(1)).alias("records"),
        F.grouping("Province_State").alias("_gp"),
        F.grouping("Country_Region").alias("_gc"),
    )
    level = F.when(F.col("_gp") == 0, "province").when(F.col("_gc") == 0, "country").otherwise("all")
    return agg.select(level.alias("level"), "Country_Region", "Province_State", "Target", "day", "total", "records")


def cumulative_by_series(records: DataFrame) -> DataFrame:
    """Per series and day: the day's value and the running total up to that day."""
    daily = records.groupBy(*SERIES, "day").agg(F.sum("TargetValue").alias("value"))
    w = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative", F.coalesce(F.sum("value").over(w), F.lit(0.0))).select(
        "Country_Region", "Province_State", "County", "Target", "day", "value", "cumulative")


def weekly_change(totals: DataFrame) -> DataFrame:
    """Weekly (Monday-based) totals per country and measure, with the change from the week before."""
    weekly = totals.groupBy("Country_Region", "Target",
                            F.to_date(F.date_trunc("week", F.col("day"))).alias("week_start")).agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("days"))
    w = Window.partitionBy("Country_Region", "Target").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    previous = F.when(prev_week == F.date_sub("week_start", 7), F.lag("total").over(w))
    out = weekly.withColumn("previous_total", previous)
    return out.withColumn("change", F.col("total") - F.col("previous_total"))
