"""Small DataFrame helpers that keep costly expressions from being repeated.

Catalyst pushes a filter below the projection that computes the filtered
value and substitutes the expression, so a costly value is computed twice.
It also infers a ``size(array) > 0`` filter for ``explode`` and pushes it the
same way.  Exploding with ``explode_outer`` and filtering the generator's
output keeps each expression in one place: nothing can be pushed below the
generator that produces the filtered column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Partitions that each split of a large input is dealt to.
SPREAD = 4
# More partitions than any job has.
MAX_PARTITIONS = 1_000_000


def explode_computed(df: DataFrame, array: Column, out: str, keep: list | None = None) -> DataFrame:
    """One row per element of a computed array column; empty or NULL arrays give none."""
    cols = keep if keep is not None else [F.col(c) for c in df.columns]
    return df.select(*cols, F.explode_outer(array).alias(out)).where(F.col(out).isNotNull())


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on values computed by the projection just below, without copying them."""
    flag = F.explode_outer(F.when(condition, F.array(F.lit(True))))
    return df.select("*", flag.alias("_keep_row")).where(F.col("_keep_row").isNotNull()).drop("_keep_row")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from the stored result.

    Used at stage boundaries where a result feeds several later steps: the
    rows are written as Parquet under the session's checkpoint folder (the
    shared ``spark.checkpoint.dir`` on a cluster) and read back, which cuts
    the lineage, so the plans that follow stay small and a lost executor
    does not force the stage to be recomputed from the inputs.
    """
    import os
    import uuid

    from trailcover.session import ensure_checkpoint_dir

    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), "stages", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key``, so that costly work per row is shared by all cores.

    The number of file splits does not tell where the rows are: a Parquet row
    group is read by one task, however many splits its file has.  There is a
    partition per core at least, and more as the input grows.
    """
    cores = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    splits = df.rdd.getNumPartitions()
    return df.repartition(cores if splits < cores else SPREAD * splits, key)


def compiled_apart(df: DataFrame) -> DataFrame:
    """The same rows; the steps before and after are compiled as separate code.

    Spark compiles consecutive steps into one method, and the JVM interprets
    methods of more than 8000 bytes, many times slower.  Asking for more
    partitions than there are leaves them as they are, without a shuffle, and
    ends the method.
    """
    return df.coalesce(MAX_PARTITIONS)
