"""Explicit-schema readers for the pipeline's tables.

Every table is a Parquet folder or file read with its declared schema, so
column pruning and filter pushdown reach the scan and no schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the pipeline's tables from ``base_dir`` with its schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))
