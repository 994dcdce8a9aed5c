"""Drawing the documents that resemble a target text most, by importance weights.

A document's weight compares how often its words occur in the target and in the corpus.
With noise added to the weights, the highest scores are a random draw by weight.
"""

from __future__ import annotations

import functools
import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_engine.llm.arrays import SpanHash, rows_of, runs, slices, utf8
from capacity_engine.session import checkpoint_root

BUCKETS = 10_000
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10
SLICE_BYTES = 4 << 20
KNOWN_WORDS = 2_000_000  # distinct words a worker keeps before it starts anew

DIGIT_BITS = 11
BLOCK = 1 << 12  # rows that are counted together

# Bytes of words, after A-Z became a-z: digits, letters, and all of characters beyond ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


class Buckets:
    """CRC-32 buckets of distinct words, by the words' hashes."""

    def __init__(self) -> None:
        self.codes, self.buckets = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, buckets: int) -> np.ndarray:
        codes, first, place = np.unique(SpanHash(data).of(start, end), return_index=True, return_inverse=True)
        if len(self.codes) > KNOWN_WORDS:
            self.__init__()
        new = np.flatnonzero(np.searchsorted(self.codes, codes, "left") == np.searchsorted(self.codes, codes, "right"))
        raw = memoryview(data)
        found = np.array([zlib.crc32(raw[a:b]) for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())], np.int64)
        at = np.searchsorted(self.codes, codes[new])
        self.codes, self.buckets = np.insert(self.codes, at, codes[new]), np.insert(self.buckets, at, found)
        return (self.buckets[np.searchsorted(self.codes, codes)] % buckets)[place]


@functools.lru_cache(1)
def known_words() -> Buckets:
    return Buckets()


def word_buckets(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of the column, and the row that holds it."""
    data, bounds = utf8(column)
    data = LOWER[data]
    start, end = runs(WORD[data], bounds)
    return known_words().of(data, start, end, buckets), rows_of(start, bounds)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            total += np.bincount(word_buckets(batch["text"], buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():  # one row per bucket at most
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    size = len(corpus)
    s_all, t_all = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: object, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def document_scores(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """Each document's number of words, weight and score; ``row`` tells rows apart that share an id."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found, row = word_buckets(batch["text"], len(shared.value))
            n = np.bincount(row, minlength=len(batch))
            sums = np.zeros(len(batch), np.int64)
            np.add.at(sums, row, shared.value[found])
            weight = sums // np.maximum(n, 1)
            drawn = np.array([noise(d, seed) for d in batch["doc_id"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (n, weight, weight + drawn))],
                                             ["doc_id", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, n_features long, weight long, score long").withColumn("row", F.monotonically_increasing_id())


def counting_pass(rows: DataFrame, digit: str, block: int) -> DataFrame:
    """One stable counting sort: rows in the order of their digit, and among equals in that of their place.

    A row's new place is the number of rows with smaller digits, of rows with its digit in
    earlier blocks, and of those before it in its own. Only the first is a total that the
    driver adds up, one number for each value of the digit.
    """
    rows = rows.withColumn("digit", F.expr(digit)).withColumn("block", F.floor(F.col("place") / block))
    group = ["digit", "block"]
    ranked = rows.withColumn("before", F.row_number().over(Window.partitionBy(*group).orderBy("place")) - 1)
    counts = rows.groupBy(*group).agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
    totals = dict(map(tuple, counts.groupBy("digit").agg(F.sum("n")).collect()))
    smaller = np.cumsum([0] + [totals.get(value, 0) for value in range(max(totals, default=0))]).tolist()
    first = F.get(F.expr(f"array({', '.join(f'{n}L' for n in smaller)})"), "digit")
    offsets = counts.select(*group, (earlier + first).alias("offset"))
    return ranked.join(offsets, group).withColumn("place", F.col("offset") + F.col("before")).drop(*group, "before", "offset")


def radix_places(rows: DataFrame, keys: list[str], digit_bits: int = DIGIT_BITS, block: int = BLOCK) -> DataFrame:
    """Adds each row's ``place`` from 0 when sorted by the keys, which are long columns without nulls.

    An LSD radix sort: from the last key's lowest digit to the first key's highest, a stable pass
    for each digit in which rows differ. ``rows`` has a column ``row`` of distinct numbers.
    """
    # With the sign bit turned over, negative numbers come before the others.
    flipped = [F.col(k).bitwiseXOR(F.lit(-2**63)).alias(k) for k in keys]
    rows = rows.select("row", *flipped, F.col("row").alias("place")).checkpoint()
    bits = rows.agg(*[F.bit_or(k) for k in keys], *[F.bit_and(k) for k in keys]).first()
    for i, key in reversed(list(enumerate(keys))):
        # Even if all keys are equal, it takes a pass to number the rows.
        width = max(1, (((bits[i] or 0) ^ (bits[len(keys) + i] or 0)) % 2**64).bit_length())
        size = math.ceil(width / math.ceil(width / digit_bits))
        for low in range(0, width, size):
            digit = f"cast(shiftrightunsigned({key}, {low}) & {(1 << min(size, 64 - low)) - 1} AS int)"
            rows = counting_pass(rows, digit, block).checkpoint()
    return rows.select("row", "place")


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
              buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Weigh all documents by their likeness to the target's texts, and draw ``percent`` of them.

    Takes ``doc_id`` (an integer) and ``text`` of the documents and ``text`` of the target; other
    columns are ignored. A null text has no words, and its weight is 0. Only documents of at least
    ``least_words`` words can be drawn. Of equal scores the smaller id comes first, and a null id
    before all others; rows that share an id are drawn each for itself. Returns one row per row:
    ``doc_id``, ``n_features`` (words), ``weight``, ``score``, and ``rank`` from 1 of those drawn.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = document_scores(docs, gains, seed).checkpoint()
    able = scored.where(F.col("n_features") >= least_words)
    places = radix_places(able.select("row", (-F.col("score")).alias("least"), F.coalesce("doc_id", F.lit(-2**63)).alias("id")),
                          ["least", "id"])
    ranks = places.where(F.col("place") < able.count() * percent // 100).select("row", (F.col("place") + 1).alias("rank"))
    return scored.join(ranks, "row", "left").drop("row")


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, with the rank of those drawn for their likeness to the benchmark's texts."""
    return resampled(*(spark.read.parquet(f"{sf_dir}/{table}.parquet") for table in ("documents", "benchmark")))
