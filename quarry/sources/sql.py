"""SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword argument visible as a temporary view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
