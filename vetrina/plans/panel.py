"""Panel jobs: current records, dates, lags, splits, totals, gaps, roll-ups and the CSV scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.operators import panel as pn
from vetrina.operators.ordering import number_rows
from vetrina.sources.panel_csv import read_panel_csv
from vetrina.sources.tables import read_table

_CURRENT_SQL = """
WITH v AS (SELECT Id, count(DISTINCT Loaded_At) AS versions, max(Loaded_At) AS mx FROM panel_daily GROUP BY Id),
cur AS (SELECT DISTINCT p.*, v.versions FROM panel_daily p JOIN v ON p.Id = v.Id AND p.Loaded_At = v.mx),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(trim(Date), '\\d{4}-\\d{1,2}-\\d{1,2}')
    THEN try_cast(printf('%s-%02d-%02d', split_part(trim(Date), '-', 1), CAST(split_part(trim(Date), '-', 2) AS INT),
                         CAST(split_part(trim(Date), '-', 3) AS INT)) AS DATE) END AS day
  FROM cur)
"""

PANEL_APPLY_REVISIONS_SQL = _CURRENT_SQL + """
SELECT Id, County, Province_State, Country_Region, Population, Weight, Date, Target, TargetValue, Loaded_At, versions
FROM cur
"""

PARSE_PANEL_DATES_SQL = """
SELECT Id, Loaded_At, Date, CASE WHEN regexp_full_match(trim(Date), '\\d{4}-\\d{1,2}-\\d{1,2}')
    THEN try_cast(printf('%s-%02d-%02d', split_part(trim(Date), '-', 1), CAST(split_part(trim(Date), '-', 2) AS INT),
                         CAST(split_part(trim(Date), '-', 3) AS INT)) AS DATE) END AS day
FROM panel_daily
"""

PANEL_DAILY_TOTALS_SQL = _CURRENT_SQL + """
SELECT Country_Region, Target, day, coalesce(sum(TargetValue), 0.0) AS total, count(*) AS records,
       count(*) FILTER (WHERE TargetValue IS NULL) AS null_values
FROM dated WHERE day IS NOT NULL GROUP BY Country_Region, Target, day
"""

PANEL_LAG_BY_SERIES_SQL = _CURRENT_SQL + """
SELECT Id, Country_Region, Province_State, County, Target, day, TargetValue,
  lag(TargetValue) OVER w AS PreviousDay, lag(day) OVER w AS prev_day
FROM dated WHERE day IS NOT NULL
WINDOW w AS (PARTITION BY Country_Region, Province_State, County, Target ORDER BY day, Id)
"""

PANEL_LAG_BY_TARGET_SQL = _CURRENT_SQL + """
SELECT Id, Country_Region, Province_State, County, Target, day, TargetValue,
  lag(TargetValue) OVER w AS PreviousDay, lag(day) OVER w AS prev_day
FROM dated WHERE day IS NOT NULL
WINDOW w AS (PARTITION BY Target ORDER BY day, Id)
"""

PANEL_TEMPORAL_SPLIT_SQL = _CURRENT_SQL + """
SELECT Id, day, CASE WHEN day < DATE '2020-04-27' THEN 'train' WHEN day >= DATE '2020-04-27' THEN 'test' END AS split
FROM dated
"""

LAG_BASELINE_ERROR_SQL = _CURRENT_SQL + """,
lagged AS (
  SELECT Target, day, TargetValue, lag(TargetValue) OVER (PARTITION BY Country_Region, Province_State, County, Target
                                                          ORDER BY day, Id) AS PreviousDay
  FROM dated WHERE day IS NOT NULL)
SELECT Target, count(*) AS n, avg(abs(TargetValue - PreviousDay)) AS mae,
       sqrt(avg((TargetValue - PreviousDay) * (TargetValue - PreviousDay))) AS rmse
FROM lagged WHERE day >= DATE '2020-04-27' AND TargetValue IS NOT NULL AND PreviousDay IS NOT NULL
GROUP BY ROLLUP (Target)
"""

PANEL_CUMULATIVE_BY_SERIES_SQL = _CURRENT_SQL + """,
daily AS (SELECT Country_Region, Province_State, County, Target, day, sum(TargetValue) AS value
          FROM dated WHERE day IS NOT NULL GROUP BY ALL)
SELECT *, coalesce(sum(value) OVER (PARTITION BY Country_Region, Province_State, County, Target ORDER BY day
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS cumulative
FROM daily
"""

PANEL_GEO_ROLLUP_SQL = _CURRENT_SQL + """
SELECT CASE GROUPING(Country_Region, Province_State) WHEN 0 THEN 'province' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       Country_Region, Province_State, Target, day, coalesce(sum(TargetValue), 0.0) AS total, count(*) AS records
FROM dated WHERE day IS NOT NULL
GROUP BY GROUPING SETS ((Target, day, Country_Region, Province_State), (Target, day, Country_Region), (Target, day))
"""

SERIES_ACTUALS_SQL = _CURRENT_SQL + """,
lagged AS (
  SELECT Id, Country_Region, Province_State, County, Target, day, TargetValue,
    lag(TargetValue) OVER (PARTITION BY Country_Region, Province_State, County, Target ORDER BY day, Id) AS PreviousDay
  FROM dated WHERE day IS NOT NULL)
SELECT Id, CAST(row_number() OVER (ORDER BY day, Province_State NULLS FIRST, County NULLS FIRST, Id) AS INT) AS pos,
       Province_State, County, day, TargetValue, PreviousDay
FROM lagged WHERE Country_Region = 'Norvalia' AND Target = 'ConfirmedCases'
"""

PANEL_FILL_MISSING_SQL = """
SELECT Id, coalesce(County, 'na') AS County, coalesce(Province_State, 'na') AS Province_State,
       coalesce(Country_Region, 'na') AS Country_Region, Population, Weight, coalesce(Date, 'na') AS Date,
       coalesce(Target, 'na') AS Target, TargetValue, Loaded_At
FROM panel_daily
"""

PANEL_SERIES_GAPS_SQL = _CURRENT_SQL + """,
s AS (SELECT Country_Region, Province_State, County, Target, min(day) AS first_day, max(day) AS last_day,
             CAST(count(DISTINCT day) AS INT) AS days_present, list(DISTINCT day) AS days
      FROM dated WHERE day IS NOT NULL GROUP BY Country_Region, Province_State, County, Target),
g AS (SELECT *, list_filter(CAST(generate_series(first_day, last_day, INTERVAL 1 DAY) AS DATE[]),
                            lambda d: NOT list_contains(days, d)) AS missing_days FROM s)
SELECT Country_Region, Province_State, County, Target, first_day, last_day, days_present, missing_days
FROM g WHERE len(missing_days) > 0
"""

PANEL_WEEKLY_CHANGE_SQL = _CURRENT_SQL + """,
t AS (SELECT Country_Region, Target, day, coalesce(sum(TargetValue), 0.0) AS total
      FROM dated WHERE day IS NOT NULL GROUP BY Country_Region, Target, day),
w AS (SELECT Country_Region, Target, CAST(date_trunc('week', day) AS DATE) AS week_start, sum(total) AS total,
             count(*) AS days FROM t GROUP BY ALL)
SELECT w.Country_Region, w.Target, w.week_start, w.total, w.days, p.total AS previous_total,
       w.total - p.total AS change
FROM w LEFT JOIN w AS p ON p.Country_Region = w.Country_Region AND p.Target = w.Target
                        AND p.week_start = w.week_start - INTERVAL 7 DAY
"""


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "panel_daily")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return pn.current_records(_panel(spark, folder))


def panel_apply_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per record Id, with its number of loaded versions."""
    return pn.apply_revisions(_panel(spark, folder))


def parse_panel_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The date text of every panel row parsed to a calendar date (null when invalid)."""
    return pn.with_day(_panel(spark, folder)).select("Id", "Loaded_At", "Date", "day")


def panel_fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Missing text values become 'na'; numbers keep their nulls."""
    return pn.fill_missing_text(_panel(spark, folder)).select(*pn.PANEL_COLUMNS)


def panel_lag_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each current record with the previous reported value of its place and measure."""
    return pn.lag_by_series(_records(spark, folder))


def panel_lag_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """The previous value across all places of one measure, as the original script computed it."""
    return pn.lag_by_target(_records(spark, folder))


def panel_temporal_split(spark: SparkSession, folder: str, cutoff: str = pn.DEFAULT_CUTOFF) -> DataFrame:
    """Train / test label of every current record at ``cutoff``."""
    records = pn.with_day(pn.apply_revisions(_panel(spark, folder)))
    return records.select("Id", "day", pn.temporal_split(records, cutoff).alias("split"))


def series_actuals(spark: SparkSession, folder: str, country: str = "Norvalia",
                   target: str = "ConfirmedCases") -> DataFrame:
    """One country's records of one measure in day order, the source of the forecast chart."""
    lagged = pn.lag_by_series(_records(spark, folder))
    chosen = lagged.where((F.col("Country_Region") == country) & (F.col("Target") == target))
    order = [F.col("day").asc(), F.col("Province_State").asc_nulls_first(), F.col("County").asc_nulls_first(),
             F.col("Id").asc()]
    numbered = number_rows(chosen, order, "pos", start=1)
    return numbered.select("Id", F.col("pos").cast("int").alias("pos"), "Province_State", "County", "day",
                           "TargetValue", "PreviousDay")


def panel_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, measure and day: the sum over all places of the current records."""
    return pn.daily_totals(_records(spark, folder))


def panel_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days missing inside each series' reported range."""
    return pn.series_gaps(_records(spark, folder))


def lag_baseline_error(spark: SparkSession, folder: str, cutoff: str = pn.DEFAULT_CUTOFF) -> DataFrame:
    """Error of predicting the previous reported value, per measure and overall."""
    lagged = pn.lag_by_series(_records(spark, folder))
    test = lagged.where((F.col("day") >= F.lit(cutoff).cast("date")) & F.col("TargetValue").isNotNull()
                        & F.col("PreviousDay").isNotNull())
    diff = F.col("TargetValue") - F.col("PreviousDay")
    return test.rollup("Target").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(diff)).alias("mae"),
                                     F.sqrt(F.avg(diff * diff)).alias("rmse"))


def panel_geo_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Province, country and whole-panel totals per measure and day."""
    return pn.geo_rollup(_records(spark, folder))


def panel_cumulative_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of each place's measure over its days."""
    return pn.cumulative_by_series(_records(spark, folder))


def panel_weekly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly totals per country and measure, with the change from the week before."""
    return pn.weekly_change(pn.daily_totals(_records(spark, folder)))


PANEL_CSV_TYPES = {"Id": "bigint", "County": "string", "Province_State": "string", "Country_Region": "string",
                   "Population": "bigint", "Weight": "double", "Date": "string", "Target": "string",
                   "TargetValue": "double", "Loaded_At": "timestamp"}


def panel_csv_scan(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Read a panel CSV folder with inferred types, as the forecast script did, then settle the
    columns on the panel's types (whole numbers as bigint, the date text as text)."""
    back = read_panel_csv(spark, csv_folder)
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in PANEL_CSV_TYPES.items()])
