"""Clean a document table and pack it for training, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.llm.bpe import vocabulary_path
from armature.llm.packing import pack_documents
from armature.llm.quality import quality_rules, trusted_documents
from armature.llm.repeats import remove_repeats
from armature.llm.rows import broadcast_if_few
from armature.llm.similar import similar_groups
from armature.llm.surrogates import replace_personal_data, surrogate_key
from armature.session import new_run_folder


def _with_new_text(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with its text and the text's length."""
    new = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return changed.select(*[(new[c] if c in new else F.col("document")[c]).alias(c) for c in docs.columns])


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules(docs, trusted_documents(spark, sf_dir)).where("kept").select("document.*")


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar ones.

    A row given several times is kept once, as later stages would take its copies
    for repeated text and cut all of them.
    """
    others = similar_groups(docs).where("component_id <> doc_id").select("doc_id").checkpoint()
    kept = docs.join(broadcast_if_few(others), "doc_id", "left_anti").select(*docs.columns)
    repeated = kept.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_few(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once."""
    return _with_new_text(docs, remove_repeats(docs), "kept")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data and secrets."""
    return _with_new_text(docs, replace_personal_data(docs, surrogate_key(spark)), "text")


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_text),
    ("similar documents", drop_similar_documents),
    ("repeated passages", cut_repeated_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
