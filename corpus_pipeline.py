"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, written as Parquet in the shared checkpoint
folder, so a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.llm.exact_dedup import exact_duplicates
from capacity_engine.llm.language_id import identify_language
from capacity_engine.llm.near_dedup import near_duplicates
from capacity_engine.llm.packing import pack_documents
from capacity_engine.llm.substring_dedup import drop_repeated_passages
from capacity_engine.session import fresh_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the models accept; ``lang`` stays as it is."""
    found = identify_language(docs, docs).where("accepted").select("doc_id")
    return docs.join(found, "doc_id", "left_semi").select(COLUMNS)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, and one row for each id: that with the longest text."""
    kept = docs.join(exact_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")
    longest = F.max(F.struct(F.char_length("text").alias("size"), *COLUMNS[1:])).alias("row")
    return kept.groupBy("doc_id").agg(longest).select("doc_id", "row.*").select(COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; a document that has nothing else goes."""
    found = drop_repeated_passages(docs).select(
        "doc_id", "kept", (F.size("removed") > 0).alias("changed")).where("NOT changed OR kept <> ''")
    text = F.when(F.col("changed"), F.col("kept")).otherwise(F.col("text"))
    return (docs.join(found, "doc_id").withColumn("text", text)
            .withColumn("n_chars", F.when(F.col("changed"), F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(COLUMNS))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all pieces in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_documents),
    ("repeated passages", new_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
