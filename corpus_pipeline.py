"""Turns raw documents into encoded training text in five stages.

Each stage takes the documents that the one before kept and returns a DataFrame, which
``run`` writes and reads again before the next. All stages but the last return the
columns of ``documents``; the last adds the token ids. Rows may hold nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.decontamination import without_items
from basketflow.llm.graded_quality import good_documents
from basketflow.llm.near_duplicates import one_of_each
from basketflow.llm.personal_data import without_personal_data
from basketflow.llm.pieces import encode_documents, tokenizer_file
from basketflow.llm.texts import documents_of, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the graded ratings speak against."""
    return good_documents(docs, documents_of(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near-duplicates."""
    return one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold a passage of a benchmark item."""
    return without_items(docs, documents_of(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces addresses and numbers of persons in the texts."""
    return without_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the ids of the texts; fails if any differ from those of the sentencepiece library."""
    encoded = encode_documents(docs, tokenizer_file("piece_bpe_32k.model"), tuple(docs.columns))
    wrong = F.raise_error(F.lit("Ids differ from those of the sentencepiece library"))
    checked = encoded.withColumn("ids", F.when(F.col("n_corrected") == 0, F.col("ids")).otherwise(wrong))
    return checked.drop("decoded", "n_corrected")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; returns the last one's result."""
    docs = documents_of(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
