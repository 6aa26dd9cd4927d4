"""Standing line tables that arriving files are merged into, batch by batch.

Applying an upload replaces every line applied earlier under the same file key
(provider, kind, billing month, file name) with its own lines. Each batch appends
its lines under a fresh folder and commits by writing its applied-upload log last;
the table is the committed lines of the newest applied upload per file key. So a
batch is atomic, a replay of an applied upload is skipped, an upload older than one
already applied never wins, and the result does not depend on batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carecast.plans.store import ScopedStore, _exists
from carecast.sources.uploads import FILE_KEY, current_uploads


@dataclass
class LineMerge:
    spark: SparkSession
    root: str
    kind: str

    def applied(self) -> DataFrame | None:
        """Committed applied uploads, with the batch that applied them."""
        path = f"{self.root}/log"
        return self.spark.read.parquet(path) if _exists(self.spark, path) else None

    def apply(self, uploads: DataFrame, typed_lines: DataFrame) -> bool:
        """Apply ``uploads`` of this kind; ``typed_lines`` holds their lines (and maybe
        others). Returns False when every upload was applied before."""
        new = uploads.where(F.col("kind") == self.kind).select(*FILE_KEY, "upload_id", "uploaded_at")
        applied = self.applied()
        if applied is not None:
            new = new.join(applied.select("upload_id"), "upload_id", "left_anti")
        if new.limit(1).count() == 0:
            return False
        batch = ScopedStore(self.spark, self.root).new_batch_id()
        lines = typed_lines.join(new.select("upload_id"), "upload_id", "left_semi")
        lines.write.mode("errorifexists").parquet(f"{self.root}/lines/batch={batch}")
        new.write.mode("errorifexists").parquet(f"{self.root}/log/batch={batch}")
        return True

    def table(self, like: DataFrame) -> DataFrame:
        """Lines of the newest applied upload per file key, with the columns of ``like``."""
        applied = self.applied()
        if applied is None:
            return like.limit(0)
        winners = current_uploads(applied).select("upload_id")
        schema = StructType(like.schema.fields + [StructField("batch", StringType())])
        lines = self.spark.read.schema(schema).parquet(f"{self.root}/lines")
        committed = applied.select("batch").distinct()
        return (
            lines.join(committed, "batch", "left_semi")
            .join(winners, "upload_id", "left_semi")
            .select(*like.columns)
        )
