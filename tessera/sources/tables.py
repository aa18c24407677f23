"""Parquet tables of a data folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
