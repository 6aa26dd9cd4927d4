"""Shared steps of the training-data operators: folds, bounded samples, cut lineage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.config import shared_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_fold(row_id: str, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the id's decimal text falls in ``fold`` of ``folds``; false for a null id."""
    return F.coalesce(F.crc32(F.col(row_id).cast("string")) % folds == fold, F.lit(False))


def cut(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Used where several later steps read one result, so that a lost executor costs a
    reread, not a recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def labelled_ids(labels: DataFrame, label: str, most: tuple[int, int], row_id: str = "doc_id") -> DataFrame:
    """(row_id, label): at most ``most[k]`` labelled rows of each class k, 0 and 1.

    Rows are taken in the order of a hash of their id, so the choice is random in
    effect, the same on every run, and needs no text.
    """
    known = labels.where(F.col(row_id).isNotNull()).select(row_id, F.col(label).cast("int").alias("label"))
    parts = [known.where(F.col("label") == k).orderBy(F.xxhash64(row_id), row_id).limit(most[k]) for k in (0, 1)]
    return reduce(DataFrame.unionByName, parts)


def with_outputs(df: DataFrame, packed: Column, fields: list[str]) -> DataFrame:
    """``df`` with the fields of one struct column appended; same-named columns are replaced."""
    taken = {f.lower() for f in fields}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, packed.alias("_packed")).select(
        *[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken],
        *[F.col("_packed")[f].alias(f) for f in fields],
    )
