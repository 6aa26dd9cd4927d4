"""A training corpus from raw documents: good, clean, distinct, uncontaminated and mixed.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes every
stage's result as Parquet to the shared checkpoint folder and reads it back for the next
one, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.config import shared_dir
from carecast.llm.common import read
from carecast.llm.decontamination import without_items
from carecast.llm.mixing import fit_domains, mix_to_targets
from carecast.llm.quality import fit_quality, quality_column
from carecast.llm.queries import labelled_languages
from carecast.llm.simhash import keep_one_per_group
from carecast.llm.toxicity import fit_toxicity, toxicity_column


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, read(spark, tables_dir, "labels"))
    return docs.where(quality_column(model)(F.col("text")) >= 0.3)


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    model = fit_toxicity(docs, read(spark, tables_dir, "labels"))
    return docs.where(toxicity_column(model)(F.col("text")) < 0.7)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs, words=4, max_bits=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_items(docs, read(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents left, each with how often to use it so that languages weigh the same."""
    return mix_to_targets(docs, fit_domains(labelled_languages(docs, read(spark, tables_dir, "labels"))))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_distinct),
    ("benchmark", keep_uncontaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read(spark, tables_dir, "documents"), f"{shared_dir(spark)}/corpus/{uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
