"""Near duplicates by weighted MinHash.

Texts are bags of word shingles. Each copy of a shingle is a level of a discretised
weight; the levels 1, 2, 3-4, 5-8 and so on of a shingle are Poisson processes whose
points arrive in order of time, each at one level and one register of the signature.
A bag sees the points at the levels it has, and a register keeps the earliest. Two
bags then agree in a register with the probability of their weighted Jaccard
similarity, and a shingle is done as soon as its next point is too late for all
registers, mostly after one or two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.llm.arrays import SpanHash, gather, mix, slices, words
from capacity_engine.llm.components import connected_components, in_blocks
from capacity_engine.session import checkpoint_root

SHINGLE = 5  # words
SIMILARITY = 0.8
BANDS, ROWS = 24, 5  # pairs of the least similarity share a band with a probability over 0.9999
SLICE_BYTES = 1 << 20  # of text that is cut into words at once, which takes 50 times the memory
BLOCK_ROWS, BLOCK_BYTES = 256, 4 << 20  # of a part of the documents that share a band


def bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of each row's distinct shingles, and a hash of each row's words.

    A row of fewer words than a shingle has is one shingle.
    """
    found, first = [bags_at_once(column[:0])], 0
    for piece in slices([pa.RecordBatch.from_arrays([column], ["text"])], "text", SLICE_BYTES):
        row, *rest = bags_at_once(piece["text"])
        found.append((row + first, *rest))
        first += len(piece)
    row, shingle, count, code = map(np.concatenate, zip(*found))
    return row, shingle, count, code


def bags_at_once(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bags of a few texts."""
    _, _, _, hashes, bounds = words(column)
    spans = SpanHash(hashes)
    size = np.diff(bounds)
    count = np.where(size > 0, np.maximum(size - SHINGLE + 1, 1), 0)
    row = np.repeat(np.arange(len(size)), count)
    start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + bounds[row]
    shingles = spans.of(start, np.minimum(start + SHINGLE, bounds[row + 1]))
    order = np.lexsort((shingles, row))
    row, shingles = row[order], shingles[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    first = np.flatnonzero(new)
    return row[first], shingles[first], np.diff(np.append(first, len(row))), spans.of(bounds[:-1], bounds[1:])


def bag_signatures(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """Earliest arrival in each register, for each of ``rows`` bags; infinite for an empty bag."""
    # One process for level 0 and for each range [2^(k-1), 2^k) of levels below the count.
    ranges = np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1
    item = np.repeat(np.arange(len(row)), ranges)
    k = np.arange(len(item)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(k > 0, 1 << np.maximum(k - 1, 0), 0)
    width = np.maximum(low, 1)
    row, count, seed = row[item], count[item], mix(shingle[item] + k.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    time = np.zeros(len(row))
    earliest = np.full((rows, registers), np.inf)
    while len(row):
        seed = mix(seed + np.uint64(0xD1B54A32D192ED03))
        time = time - np.log((seed >> np.uint64(11)).astype(np.float64) / 2**53 + 2**-54) / width
        draw = mix(seed)
        level = low + ((draw >> np.uint64(32)) % width.astype(np.uint64)).astype(np.int64)
        seen = level < count
        np.minimum.at(earliest, (row[seen], ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)[seen]), time[seen])
        left = np.unique(row)
        latest = np.zeros(rows)
        latest[left] = earliest[left].max(1)
        go = time < latest[row]
        row, count, seed, time, low, width = (x[go] for x in (row, count, seed, time, low, width))
    return earliest


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, a hash of the words (``code``) and the hashes of the signature's bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            row, shingle, count, code = bags(batch["text"])
            earliest = bag_signatures(row, shingle, count, len(batch), BANDS * ROWS).view(np.uint64).ravel()
            at = np.arange(len(batch) * BANDS) * ROWS
            bands = SpanHash(mix(earliest)).of(at, at + ROWS).view(np.int64)
            some = np.bincount(row, minlength=len(batch)) > 0
            lists = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(code.view(np.int64)), pa.ListArray.from_arrays(lists, pa.array(bands[np.repeat(some, BANDS)]))],
                ["doc_id", "code", "bands"])

    return docs.mapInArrow(sign, "doc_id long, code long, bands array<long>")


def verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with their weighted Jaccard similarity, from the whole texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text", SLICE_BYTES), "other", SLICE_BYTES):
            both = pa.concat_arrays([batch["text"], batch["other"]])
            row, shingle, count, _ = bags(both)
            row = row % len(batch)
            order = np.lexsort((shingle, row))
            row, shingle, count = row[order], shingle[order], count[order]
            same = np.flatnonzero((row[1:] == row[:-1]) & (shingle[1:] == shingle[:-1]))
            shared = np.bincount(row[same], np.minimum(count[same], count[same + 1]), len(batch))
            total = np.bincount(row, count, len(batch)) - shared
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(shared / np.maximum(total, 1))], ["a", "b", "similarity"])

    texts = docs.select("doc_id", "text")
    first = pairs.join(texts, F.col("a") == F.col("doc_id")).select("a", "b", "text")
    second = (pairs.select("b").distinct().join(texts, F.col("b") == F.col("doc_id"))
              .select(F.col("b").alias("id"), F.col("text").alias("other")))
    # A document with very many near copies is sent to each part of them that Spark splits off.
    return (first.join(second, F.col("b") == F.col("id")).select("a", "b", "text", "other")
            .mapInArrow(compare, "a long, b long, similarity double"))


def links_between(block: pa.Table) -> pa.Table:
    """Links that join the groups (``component``) of a block's documents, enough to connect all that are similar."""
    ids, part, group = block["a"].to_numpy(), block["part"].to_numpy(), block["component"].to_numpy().copy()
    row, shingle, count, _ = bags(block["text"].combine_chunks())
    names, shingle = np.unique(shingle, return_inverse=True)
    bounds, size = np.searchsorted(row, np.arange(len(ids) + 1)), np.bincount(row, count, len(ids))
    across, weight, found = block["one"][0] != block["two"][0], np.zeros(len(names), np.int64), []
    for x in range(len(ids)):
        apart = (group[x + 1:] != group[x]) & (np.minimum(size[x + 1:], size[x]) >= SIMILARITY * np.maximum(size[x + 1:], size[x]))
        if across:
            apart &= part[x + 1:] != part[x]
        others = x + 1 + np.flatnonzero(apart)
        if not len(others):
            continue
        own = slice(bounds[x], bounds[x + 1])
        weight[shingle[own]] = count[own]
        start, length = bounds[others], bounds[others + 1] - bounds[others]
        least = np.minimum(weight[gather(shingle, start, length)], gather(count, start, length))
        shared = np.add.reduceat(least, np.cumsum(length) - length)
        weight[shingle[own]] = 0
        for y in others[shared / (size[x] + size[others] - shared) >= SIMILARITY]:
            if group[y] != group[x]:
                found.append((ids[x], ids[y]))
                group[group == group[y]] = group[x]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def remaining_links(docs: DataFrame, met: DataFrame, groups: DataFrame, block_rows: int) -> DataFrame:
    """Links between documents that share a band (``met``) but are in different ``groups``."""
    placed = met.join(groups, F.col("a") == F.col("node"), "left").select("a", "low", "members", F.coalesce("component", "a").alias("component"))
    texts = docs.select("doc_id", "text")
    size = texts.select(F.col("doc_id").alias("a"), F.octet_length("text").alias("bytes"))
    mixed = (placed.join(size, "a").groupBy("low", "members")
             .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
             .where("least < most").select("low", "members", F.ceil(F.greatest(F.col("n") / block_rows, F.col("bytes") / BLOCK_BYTES)).alias("needed")))
    apart = placed.join(mixed, ["low", "members"])
    blocks = in_blocks(apart, "a", F.col("needed")).join(texts, F.col("a") == F.col("doc_id"))
    return (blocks.select("low", "members", "one", "two", "part", "a", "component", "text")
            .groupBy("low", "members", "one", "two").applyInArrow(links_between, "a long, b long"))


def near_duplicates(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Documents are linked if
    the weighted Jaccard similarity of their five-word shingles, checked on the whole
    texts, is 0.8 or more; groups are what links connect. Texts with the same words are
    one group. A text of fewer than five words is one shingle; one without words is a
    group of its own. Rows without an id are left out; rows that share an id are one
    document. Returns ``doc_id``, ``group_id`` (its smallest id) and ``kept``.

    In each band, documents are first compared with the smallest id that shares it. That
    settles most groups without all of their pairs. Where documents that share a band are
    still in different groups, those of different groups are compared with one another,
    in blocks of a bounded size that return no more links than they have documents.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signatures = signed(docs).checkpoint()
    worded = F.size("bands") > 0
    copies = signatures.where(worded).groupBy("code").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    banded = copies.select("first", F.posexplode("bands").alias("band", "value"))
    # Bands that the same documents share are one: they have the same members.
    shared = (banded.groupBy("band", "value").agg(F.min("first").alias("low"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("first")).alias("members"))
              .where("n > 1").select(F.col("band").alias("in_band"), F.col("value").alias("of_value"), "low", "members"))
    met = (banded.join(shared, (F.col("band") == F.col("in_band")) & (F.col("value") == F.col("of_value")))
           .select(F.col("first").alias("a"), "low", "members").distinct().checkpoint())
    lows = met.where("a <> low").select("a", F.col("low").alias("b")).distinct()
    links = verified(docs, lows).where(F.col("similarity") >= SIMILARITY).select("a", "b").checkpoint()
    links = links.union(remaining_links(docs, met, connected_components(links), block_rows))
    groups = connected_components(links)
    classes = (copies.join(groups, F.col("first") == F.col("node"), "left")
               .select(F.col("code").alias("of_code"), F.coalesce("component", "first").alias("group_id")))
    group = F.when(worded, F.col("group_id")).otherwise(F.col("doc_id"))
    # Texts without words share a code, but no group.
    return (signatures.join(classes, (F.col("code") == F.col("of_code")) & worded, "left")
            .select("doc_id", group.alias("group_id"), (F.col("doc_id") == group).alias("kept")))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, of which one is kept."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
