"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str, base_path: str | None = None
) -> DataFrame:
    """The Parquet table at ``path``; empty when nothing was ever written there.

    Only a missing path means "no rows yet".  Every other failure, such as a
    file system that cannot be reached, is raised: taken for an empty table it
    would publish answers with rows missing.
    """
    reader = spark.read.schema(schema)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
