"""The daily panel as comma-separated text with a header, read back with type inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_panel_csv(panel: DataFrame, path: str) -> None:
    """Write with a header; timestamps as ISO-8601 with their UTC offset; empty and null values
    as empty fields."""
    (panel.write.mode("overwrite").option("header", "true").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("timestampFormat", TIMESTAMP_FORMAT).csv(path))


def read_panel_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a panel CSV folder; without a schema the column types are inferred (a full pass)."""
    reader = (spark.read.option("header", "true").option("timestampFormat", TIMESTAMP_FORMAT)
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)
