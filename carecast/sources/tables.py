"""Loading the landed tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from carecast.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema; columns bind by name."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The four landed tables a billing run reads."""

    file_uploads: DataFrame
    authorizations: DataFrame
    attendance: DataFrame
    care_providers: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, with_registry: bool = False) -> Inputs:
        return cls(
            file_uploads=read_table(spark, tables_dir, "file_uploads"),
            authorizations=read_table(spark, tables_dir, "authorizations"),
            attendance=read_table(spark, tables_dir, "attendance"),
            care_providers=read_table(spark, tables_dir, "care_providers") if with_registry else None,
        )

    def registry(self) -> DataFrame:
        if self.care_providers is None:
            raise ValueError("this run was loaded without the provider registry")
        return self.care_providers

    def with_uploads(self, file_uploads: DataFrame) -> Inputs:
        """The same lines seen through another set of uploads, e.g. those known at a time."""
        return replace(self, file_uploads=file_uploads)
