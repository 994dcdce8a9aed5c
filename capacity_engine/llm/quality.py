"""Text quality scored by a factorisation machine.

Features are hashed words, by how often they occur, and figures of the text's structure
and length. Besides a weight, every feature has a short vector, and each pair of features
counts with the product of its vectors. The sum over all pairs is had in linear time, as
half the difference between the square of the sum and the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.llm.arrays import slices, words
from capacity_engine.llm.language_id import held_out, labelled_sample

WORDS = 1 << 14  # hashed words
FACTORS = 8
SAMPLE_ROWS = 3_000  # labelled texts to learn from, about; the driver holds them
EPOCHS = 30
BATCH = 256
GOOD = 0.3  # least score of a text that counts as good
SLICE_BYTES = 4 << 20

UPPER, LOWER, DIGIT, SIGN = (np.zeros(256, bool) for _ in range(4))
UPPER[ord("A"):ord("Z") + 1] = LOWER[ord("a"):ord("z") + 1] = DIGIT[ord("0"):ord("9") + 1] = True
SIGN[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
N_FIGURES = 14


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row: bounds among all (feature, value) pairs, which follow."""
    data, start, end, hashes, bounds = words(texts)
    size, rows = np.diff(bounds), len(texts)
    row = np.repeat(np.arange(rows), size)
    order = np.lexsort((hashes, row))
    ordered, owner = hashes[order], row[order]
    new = np.ones(len(order), bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(order)))
    some = np.maximum(size, 1)

    def per_row(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data])])
        return per_row(total[end] - total[start]) / np.maximum(per_row(end - start), 1)

    last, initial = data[end - 1], data[start]
    repeated = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])]) if len(row) else np.zeros(0)
    length = end - start
    figures = np.stack([
        np.ones(rows), np.log1p(size) / 5, np.minimum(per_row(length) / some / 10, 3),
        np.sqrt(np.maximum(per_row(length ** 2) / some - (per_row(length) / some) ** 2, 0)) / 10,
        share(UPPER), share(DIGIT), share(SIGN), 1 - share(UPPER) - share(LOWER) - share(DIGIT) - share(SIGN),
        np.bincount(owner[first], minlength=rows) / some, per_row(repeated) / some,
        per_row(SIGN[last] & (last != ord(".")) & (last != ord(","))) / some,
        per_row(last == ord(".")) / some * 5, per_row(UPPER[initial]) / some, per_row(length == 1) / some,
    ], 1)
    value = np.sqrt(count) / np.sqrt(some)[owner[first]]
    feature = (ordered[first] % np.uint64(WORDS)).astype(np.int64) + N_FIGURES
    n_words = np.bincount(owner[first], minlength=rows)
    limits = np.concatenate([[0], np.cumsum(n_words + N_FIGURES)])
    index, values = np.empty(limits[-1], np.int64), np.empty(limits[-1])
    at = (limits[:-1, None] + np.arange(N_FIGURES)).ravel()
    rest = np.ones(limits[-1], bool)
    rest[at] = False
    index[at], values[at] = np.tile(np.arange(N_FIGURES), rows), figures.ravel()
    index[rest], values[rest] = feature, value
    return limits, index, values


@dataclass
class Machine:
    weights: np.ndarray
    factors: np.ndarray

    def sums(self, bounds: np.ndarray, index: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Raw scores, and the sums of the factors they are made of. Every row has features."""
        weighted = self.factors[index] * value[:, None]
        total = np.add.reduceat(weighted, bounds[:-1])
        pairs = (total ** 2 - np.add.reduceat(weighted ** 2, bounds[:-1])).sum(1) / 2
        return np.add.reduceat(self.weights[index] * value, bounds[:-1]) + pairs, total

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(*features(texts))[0], -30, 30)))


def fit(texts: list[str], labels: np.ndarray, seed: int = 7) -> Machine:
    """Logistic loss, with steps that shrink for features seen often."""
    rng = np.random.default_rng(seed)
    size = WORDS + N_FIGURES
    machine = Machine(np.zeros(size), rng.normal(0, 0.05, (size, FACTORS)))
    steps = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6)
    parts = [features(pa.array(texts[k:k + BATCH], pa.string())) for k in range(0, len(texts), BATCH)]
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(part[0]) for part in parts]))])
    index, value = (np.concatenate([part[k] for part in parts]) for k in (1, 2))
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for rows in (order[k:k + BATCH] for k in range(0, len(order), BATCH)):
            n = np.diff(bounds)[rows]
            limits = np.concatenate([[0], np.cumsum(n)])
            at = np.arange(limits[-1]) + np.repeat(bounds[rows] - limits[:-1], n)
            i, x = index[at], value[at]
            raw, total = machine.sums(limits, i, x)
            error = np.repeat(1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows], n) / len(rows)
            used, which = np.unique(i, return_inverse=True)
            v = machine.factors[i]
            slopes = (error * x, (error * x)[:, None] * (np.repeat(total, n, 0) - v * x[:, None]))
            for values, seen, slope in zip((machine.weights, machine.factors), steps, slopes):
                sums = np.zeros((len(used), *slope.shape[1:]))
                np.add.at(sums, which, slope)
                sums += 1e-5 * values[used]
                seen[used] += sums ** 2
                values[used] -= 0.1 * sums / np.sqrt(seen[used])
    return machine


def score_quality(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The probability that a text is of good quality.

    The machine learns from about ``sample_rows`` rows of ``labelled`` (``doc_id``,
    ``text`` and ``quality``, 1 or 0; rows with a null are not used). ``docs`` gives
    ``doc_id`` and ``text``; other columns are ignored, and ids are not looked at. A
    null text counts as empty; empty texts have a score, too. Without anything to learn
    from, every score is 0.5. Returns ``doc_id``, ``score`` and ``good``.
    """
    sample = labelled_sample(labelled.where("text IS NOT NULL"), F.col("quality"), sample_rows).select("text", "quality").toPandas()
    machine = fit(sample["text"].tolist(), sample["quality"].to_numpy(float)) if len(sample) else Machine(
        np.zeros(WORDS + N_FIGURES), np.zeros((WORDS + N_FIGURES, FACTORS)))
    shared = docs.sparkSession.sparkContext.broadcast(machine)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found = shared.value.score(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found), pa.array(found >= GOOD)], ["doc_id", "score", "good"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, good boolean")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, and whether it was held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    found = score_quality(docs, docs.join(labels.where(~held_out()), "doc_id"))
    return found.select("doc_id", held_out().alias("held_out"), "score", F.col("good").cast("int").alias("predicted"))
