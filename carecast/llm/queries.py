"""Each operator applied to a folder of tables; every function takes (spark, tables_dir)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.config import shared_dir
from carecast.llm.common import in_fold, read
from carecast.llm.decontamination import find_items
from carecast.llm.infilling import fill_in_middle, original_text
from carecast.llm.language_model import fit_language_model, score_texts
from carecast.llm.licences import find_licences
from carecast.llm.main_text import extract_main_text
from carecast.llm.mixing import fit_domains, mix_to_targets
from carecast.llm.near_vectors import near_duplicate_vectors
from carecast.llm.quality import fit_quality, score_quality
from carecast.llm.resampling import resampling_ranks
from carecast.llm.simhash import near_duplicates
from carecast.llm.topk import integer_vectors, search
from carecast.llm.toxicity import fit_toxicity, score_toxicity
from carecast.llm.web_archive import read_archive, write_archive


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 3, 1)
    model = fit_toxicity(documents, read(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(documents, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from training."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 5, 0)
    model = fit_quality(documents.where(~held_out), read(spark, tables_dir, "labels").where(~held_out))
    scored = score_quality(documents, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, tables_dir, "documents"), words=4, max_bits=4)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all others, by integer inner product."""
    vectors = integer_vectors(read(spark, tables_dir, "embeddings"))
    return search(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, item_ids): every document that holds a benchmark item, up to a few edits."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_items(documents, read(spark, tables_dir, "benchmark"))
    return found.where(F.size("item_ids") > 0).select("doc_id", "item_ids")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to packaged web archives and read back, equal payloads stored once."""
    packages = write_archive(read(spark, tables_dir, "pages"), f"{shared_dir(spark)}/archives/{uuid4().hex}")
    ids = {c: F.regexp_extract(c, "(-?[0-9]+)$", 1).try_cast("long") for c in ("record_id", "refers_to")}
    records = read_archive(packages).withColumns(ids).withColumnRenamed("record_id", "page_id")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of the ids is held out from training."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 5, 1)
    scored = score_texts(documents, fit_language_model(documents.where(~held_out)))
    counts = ["n_tokens", "n_known", "train_tokens"]
    return scored.select("doc_id", held_out.alias("held_out"), *counts, "base_score", "score")


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that every language gives as many tokens."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    mixed = mix_to_targets(documents, fit_domains(labelled_languages(documents, read(spark, tables_dir, "labels"))))
    return mixed.select("doc_id", "n_tokens", "domain", "rate", "copies", "target_error")


def labelled_languages(documents: DataFrame, labels: DataFrame, most_rows: int = 4000) -> DataFrame:
    """(text, domain): at most ``most_rows`` documents of the labelled table with their language."""
    ids = labels.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return documents.join(F.broadcast(ids.distinct()), "doc_id").select("text", F.col("lang").alias("domain"))


def licence_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, licences, licence_sentences): every document with a known licence sentence."""
    found = find_licences(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.where(F.size("licence_sentences") > 0).select("doc_id", "licences", "licence_sentences")


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, as digests of the output and of the text rebuilt from it."""
    changed = fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text"))
    digests = {"output_sha256": F.col("output"), "restored_sha256": original_text(F.col("output"), F.col("form"))}
    shown = [F.sha2(text.cast("binary"), 256).alias(name) for name, text in digests.items()]
    return changed.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *shown)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return near_duplicate_vectors(read(spark, tables_dir, "embeddings"), similarity=0.93)


def benchmark_like_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn so that their words are spread as in the benchmark."""
    return resampling_ranks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), percent=10, least_words=20)
