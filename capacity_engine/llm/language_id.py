"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of which letter follows the last few. A text's language is
the one whose model gives it the lowest cross-entropy per letter. All languages share
sorted arrays of n-gram hashes, with a column of log-probabilities for each.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.llm.arrays import SpanHash, mix, rows_of, slices

ORDER = 4
DISCOUNT = 0.75
MARGIN = 1.25  # of the limit above the cost of known texts
SAMPLE_ROWS = 1_000  # labelled texts that the models learn from, about; the driver holds them
LEAST_ROWS = 25  # texts of each language, about, however many languages there are
SAMPLE_LETTERS = 2_500  # characters of each of these texts, from its first letter on
SLICE_BYTES = 2 << 20
CELLS = 4 << 20  # letters times languages that are scored at once
UNKNOWN = "und"


@functools.lru_cache(1)
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(k).isalpha() for k in range(0x110000)])


def letter_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case letters, and the rows' bounds; one gap stands for all between two words."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))])
    letter = letters()[points]
    edge = np.zeros(len(points) + 1, bool)
    edge[bounds] = True
    keep = letter | np.concatenate([[False], letter[:-1]]) & ~edge[:-1]
    return mix(np.where(letter, points, 0)[keep].astype(np.uint64) + np.uint64(1)), np.concatenate([[0], np.cumsum(keep)])[bounds]


@dataclass
class Models:
    """Per order, sorted n-gram hashes with log-probabilities, and sorted contexts with log back-off weights."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: np.ndarray  # log-probability of a letter never seen, for each language
    alphabet: int
    limits: np.ndarray | None = None

    def entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter of each text under each language, and the number of letters."""
        symbols, bounds = letter_hashes(texts)
        hashes, size = SpanHash(symbols), np.diff(bounds)
        room = np.arange(len(symbols)) - np.repeat(bounds[:-1], size)
        sums = np.zeros((len(texts), len(self.languages)))
        stretch = max(1, CELLS // len(self.languages))  # however long a text is, and however many languages there are
        for first in range(0, len(symbols), stretch):
            place = np.arange(first, min(first + stretch, len(symbols)))
            row = rows_of(place, bounds)
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            sums[row[starts]] -= np.add.reduceat(self.log_chances(hashes, place, room), starts, dtype=np.float64)
        return sums / np.maximum(size, 1)[:, None], size

    def log_chances(self, hashes: SpanHash, place: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Log-probability of the letter at each of these neighbouring places, under each language."""
        total, first, left = np.zeros((len(place), len(self.languages)), np.float32), place[0], place
        for order in range(ORDER, 0, -1):
            fits = room[left] >= order - 1
            here, later = left[fits], left[~fits]
            keys, values = self.grams[order - 1]
            code = hashes.of(here - order + 1, here + 1)
            at = np.minimum(np.searchsorted(keys, code), len(keys) - 1)
            known = keys[at] == code
            total[here[known] - first] += values[at[known]]
            here = here[~known]
            if order > 1 and len(here):
                keys, values = self.contexts[order - 1]
                code = hashes.of(here - order + 1, here)
                at = np.minimum(np.searchsorted(keys, code), len(keys) - 1)
                weighted = keys[at] == code
                total[here[weighted] - first] += values[at[weighted]]
            elif len(here):
                total[here - first] += self.floor
            left = np.concatenate([here, later]) if order > 1 else here
        return total

    def leeway(self, size: np.ndarray) -> np.ndarray:
        """How far chance can raise the cost per letter of a text with so many letters."""
        return np.log(self.alphabet) / np.sqrt(np.maximum(size, 1))


def fit(texts: list[str], labels: list[str]) -> Models:
    """Interpolated Kneser-Ney models of all languages, from labelled texts."""
    languages = sorted(set(labels))
    symbols, bounds = letter_hashes(pa.array(texts))
    hashes, size = SpanHash(symbols), np.diff(bounds)
    language = np.repeat(np.array([languages.index(x) for x in labels]), size)
    place = np.arange(len(symbols))
    room = place - np.repeat(bounds[:-1], size)
    alphabet = len(np.unique(symbols)) + 1
    grams, contexts = [], []
    below = None
    for order in range(1, ORDER + 1):
        end = place[room >= order - 1]
        code = hashes.of(end - order + 1, end + 1)
        keys, first, which = np.unique(code, return_index=True, return_inverse=True)
        counts = np.zeros((len(keys), len(languages)))
        if order == ORDER:
            np.add.at(counts, (which, language[end]), 1)
        else:
            # Below the highest order, an n-gram counts once for each letter it follows.
            longer = np.flatnonzero(room[end] >= order)
            before = hashes.of(end[longer] - order, end[longer] + 1)
            _, once = np.unique(mix(before) + language[end[longer]].astype(np.uint64), return_index=True)
            np.add.at(counts, (which[longer[once]], language[end[longer[once]]]), 1)
        end = end[first]
        ctx, group = np.unique(hashes.of(end - order + 1, end), return_inverse=True)
        totals, kinds = np.zeros((len(ctx), len(languages))), np.zeros((len(ctx), len(languages)))
        np.add.at(totals, group, counts)
        np.add.at(kinds, group, counts > 0)
        weight = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
        lower = 1 / alphabet if below is None else below[1][np.searchsorted(below[0], hashes.of(end - order + 2, end + 1))]
        chance = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)[group] + weight[group] * lower
        below = keys, chance
        grams.append((keys, np.log(chance).astype(np.float32)))
        contexts.append((ctx, np.log(weight).astype(np.float32)))
    return Models(languages, grams, contexts, contexts[0][1][0] - np.float32(np.log(alphabet)), alphabet)


def fit_with_limits(texts: list[str], labels: list[str]) -> Models:
    """Models of all languages, with the cost per letter up to which a text passes for each.

    Each half of a language's texts is measured by models of the other half. The limit is
    ``MARGIN`` times what nearly all of them cost, but never more than guessing letters
    blindly, which is also the limit of a language with a single text.
    """
    seen: dict[str, int] = {}
    half = np.zeros(len(labels), bool)
    for k, label in enumerate(labels):
        seen[label] = seen.get(label, 0) + 1
        half[k] = seen[label] % 2 == 0
    costs: dict[str, list[float]] = {label: [] for label in seen}
    for learned in (half, ~half):
        if not learned.any():
            continue
        models = fit([texts[k] for k in np.flatnonzero(learned)], [labels[k] for k in np.flatnonzero(learned)])
        other = [k for k in np.flatnonzero(~learned) if labels[k] in models.languages]
        entropy, size = models.entropy(pa.array([texts[k] for k in other], pa.string()))
        for row, k in enumerate(other):
            if size[row]:
                costs[labels[k]].append(entropy[row, models.languages.index(labels[k])] - models.leeway(size[row]))
    models = fit(texts, labels)
    blind = np.log(models.alphabet)
    models.limits = np.array([min(blind, MARGIN * np.quantile(costs[x], 0.99)) if costs[x] else blind for x in models.languages])
    return models


def labelled_sample(docs: DataFrame, label: Column, rows: int) -> DataFrame:
    """About ``rows`` of the rows with a label, chosen by a hash of their id."""
    docs = docs.where(label.isNotNull())
    share = min(1.0, rows / max(1, docs.count()))
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)


def sample_of_each(docs: DataFrame, rows: int, letters: int) -> DataFrame:
    """``text`` and ``lang`` of about ``rows`` labelled texts, as many of each language; of a rare one, all."""
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = docs.groupBy("lang").agg(F.count("*").alias("size"))
    each = max(LEAST_ROWS, rows // max(1, sizes.count()))
    place = F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 100)), F.lit(1 << 53)) / float(1 << 53)
    # Texts count from their first letter on, so that none is left without one.
    text = F.regexp_replace("text", r"^\P{L}+", "").substr(1, letters)
    return docs.join(F.broadcast(sizes), "lang").where(place * F.col("size") < each).select(text.alias("text"), "lang")


def identify_language(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS,
                      sample_letters: int = SAMPLE_LETTERS) -> DataFrame:
    """The language of each text.

    Models learn from about ``sample_rows`` rows of ``labelled`` (``doc_id``, ``text``,
    ``lang``), shared evenly among the languages, and from ``sample_letters`` characters of
    each. Every text is scored whole. It is accepted unless its cross-entropy is well above
    that of texts known to be in the language; short texts get more leeway. ``docs`` gives ``doc_id``
    and ``text``; other columns are ignored, and ids are not looked at. A null text or
    one without a letter is ``und`` and not accepted, and so is every text if there is
    nothing to learn from. Returns ``doc_id``, ``lang_pred``, ``score`` (the share of the
    likelihood that the language has, 0 to 1), ``entropy`` and ``accepted``.
    """
    sample = sample_of_each(labelled, sample_rows, sample_letters).toPandas()
    models = fit_with_limits(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None
    shared = docs.sparkSession.sparkContext.broadcast(models)  # bounded by the sample

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in slices(batches, "text", SLICE_BYTES):
            if models is None:
                best, share, lowest, size = (np.zeros(len(batch), t) for t in (int, float, float, int))
                names, limit = np.array([UNKNOWN]), 0.0
            else:
                entropy, size = models.entropy(batch["text"])
                best, lowest, names = entropy.argmin(1), entropy.min(1), np.array(models.languages)
                share = 1 / np.exp((lowest[:, None] - entropy) * size[:, None]).sum(1)
                limit = models.limits[best] + models.leeway(size)
            some = size > 0
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.where(some, names[best], UNKNOWN).tolist(), pa.string()),
                pa.array(np.where(some, share, 0.0)), pa.array(lowest, mask=~some),
                pa.array(some & (lowest <= limit))],
                ["doc_id", "lang_pred", "score", "entropy", "accepted"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        identify, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, entropy double, accepted boolean")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_language(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
