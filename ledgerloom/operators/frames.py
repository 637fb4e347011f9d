"""Helpers for creating, unioning and aggregating DataFrames."""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by a group-by combines metrics from several tables in a single partially aggregated shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, which for a plain scan is its total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def use_all_cores(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan that has far fewer partitions than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, unique_column)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def collect_scalar(df: DataFrame, agg_expr: str) -> Any:
    """Eagerly compute a single aggregate, so that later scans can filter on it as a literal."""
    return df.selectExpr(agg_expr).first()[0]
