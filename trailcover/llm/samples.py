"""Small helpers on tables: bounded samples of labelled rows, and names for new columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTS = 1_000_000


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int | dict) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all of them if there are fewer.

    A dictionary gives each value a number of its own; others are left out.
    Rows are chosen by a hash of ``key``, so the choice is the same on every
    run and does not depend on how the rows are partitioned.  Rows without a
    label are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    share = F.lit(0)
    for value, n in sorted(counts):
        most = per_label.get(value, 0) if isinstance(per_label, dict) else per_label
        share = F.when(F.col(label) == value, int(PARTS * min(1.0, most / n))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit(7), key), F.lit(PARTS)) < share)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, or the first longer form of it that is not a column yet."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def schema_with(rows: DataFrame, more: str) -> StructType:
    """The schema of ``rows`` with further columns, given as DDL."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(more).fields])
