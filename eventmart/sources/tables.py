"""Stored tables of a tables folder: ``{folder}/{name}.parquet`` read with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart import schemas as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference), so column types are stable."""
    reader = spark.read
    schema = S.TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
