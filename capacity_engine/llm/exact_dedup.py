"""Exact duplicates: documents whose texts are equal but for white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Texts are equal if
    they are once white space is deleted; a null text counts as empty, and all
    empty texts are one group. The longest original text stays, of equally long
    ones the smallest id (a null id comes last). Returns one row per row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text. Rows that repeat an id stay as they are; all of those with
    the kept id are marked as kept.

    Rows are grouped by a 128-bit hash and the text itself, so that texts with
    colliding hashes stay apart. Copies are combined before the shuffle, which
    moves each distinct text about once; a group of any size needs little memory.
    """
    original = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = F.regexp_replace(original, WHITE_SPACE, "")
    texts = docs.select("doc_id", F.char_length(original).alias("size"), plain.alias("plain"))
    # Without coalesce, Spark takes the hashes for nullable and first filters the rows by
    # them, at the price of a second pass over each text.
    texts = texts.withColumn("hash", F.coalesce(content_hash(F.col("plain")), F.lit("")))
    sha256 = F.coalesce(F.sha2("plain", 256), F.lit("")).alias("text_sha256")
    # Of the rows with the greatest size, those without an id order after all others.
    best = F.max(F.struct("size", F.col("doc_id").isNotNull().alias("has_id"), (-F.col("doc_id")).alias("minus_id")))
    groups = (texts.groupBy("hash", "plain").agg(best.alias("best"), F.count("*").alias("group_size"))
              .select("hash", sha256, "group_size",
                      (-F.col("best.minus_id")).alias("keep_id")))
    # Rows find their group by two hashes of the text, so that the text isn't moved
    # again. Both sides are exchanged for this join, which lets Spark split hot groups.
    rows = texts.select("doc_id", "hash", sha256)
    return (rows.join(groups, ["hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
