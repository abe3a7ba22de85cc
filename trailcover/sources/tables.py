"""Reading the input tables with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trailcover import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder (one Parquet file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, never an inferred one.

    Columns are selected by name and cast, so a file written with wider
    types (for example timestamps with a zone) still yields the declared
    types.
    """
    schema = schemas.INPUTS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_all(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Read several input tables at once."""
    return {n: scan_table(spark, root, n) for n in (names or schemas.INPUTS)}
