"""Packing documents into training sequences by the histogram of their lengths.

Only how many pieces have each length matters for a packing, so one plan serves any
number of documents: it says how many sequences hold which lengths. Pieces then find their
place by their rank among those of the same length.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_engine.llm.arrays import gather, slices, words
from capacity_engine.llm.packing import ids_of_worker
from capacity_engine.session import fresh_folder

CAPACITY = 4096
END = 2  # id that closes a document
SLICE_BYTES = 4 << 20


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end: int) -> DataFrame:
    """Each document's ids, closed by ``end`` and cut where a piece reaches ``capacity``.

    ``ids`` are little-endian 32-bit integers. ``place`` counts the pieces of the same length
    that came before in the same ``block``, which is what one task reads.
    """
    spark = docs.sparkSession
    content = bytes(spark.read.format("binaryFile").load(tokenizer_file).first()["content"]).decode()
    shared = spark.sparkContext.broadcast(content)  # a vocabulary: some 50,000 entries

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block, seen = ids_of_worker(shared.value), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            data, first, last, codes, bounds = words(batch["text"])
            # Each distinct word is looked up once.
            codes, at, word = np.unique(codes, return_index=True, return_inverse=True)
            ids, size = known.of(data, first[at], last[at], codes)
            ids, size = gather(ids, (np.cumsum(size) - size)[word], size[word]), size[word]
            limits = np.concatenate([[0], np.cumsum(size)])[bounds]
            ids, total = np.insert(ids, limits[1:], end), np.diff(limits) + 1
            count = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), count)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * capacity
            length = np.minimum(total[row] - start, capacity)
            order = np.argsort(length, kind="stable")
            place = np.empty(len(row), np.int64)
            place[order] = np.arange(len(row)) - np.searchsorted(length[order], length[order])
            place += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            # Pieces lie end to end in the order of their rows, so their ids are one buffer.
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            raw = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), *map(pa.array, (total[row], start, length)), raw,
                 pa.array(np.full(len(row), block)), pa.array(place)],
                ["doc_id", "doc_tokens", "start", "length", "ids", "block", "place"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        cut, f"doc_id {kind}, doc_tokens long, start long, length long, ids binary, block long, place long")


def shortest_pack_first(counts: list[int], capacity: int) -> np.ndarray:
    """The plan for ``counts[n]`` pieces of each length n, as rows sorted by length and rank.

    Sequences of equal content are one pattern with a count. Lengths go longest first to the
    pattern that is filled exactly, or else to the emptiest one. Where even that lacks room, the
    piece is cut, and its rest waits among the pieces of its length. There are as many full
    sequences as the ids fill, and one for each power of two in what remains, so nothing is padded.

    A row says where ``count`` pieces of a ``length`` go, from the ``rank``-th on: to sequences from
    ``sequence`` on, at ``offset``, with their first ``used`` ids; ``rest`` is the rank of the first
    rest among the pieces of its length. Placing a length splits one pattern at most, so the size
    of the plan depends on the capacity, not on how many pieces there are.
    """
    counts, plan = list(counts), []
    full, remains = divmod(sum(n * count for n, count in enumerate(counts)), capacity)
    patterns, emptiest = defaultdict(list), []

    def keep(room: int, size: int, sequence: int, count: int) -> None:
        if room and count:
            if not patterns[room]:
                heapq.heappush(emptiest, -room)
            patterns[room].append((size, sequence, count))

    keep(capacity, capacity, 0, full)
    for bit in range(remains.bit_length()):
        if remains >> bit & 1:
            keep(1 << bit, 1 << bit, full, 1)
            full += 1
    for length in range(capacity, 0, -1):
        rank = 0
        while rank < counts[length]:
            while not patterns[-emptiest[0]]:
                heapq.heappop(emptiest)
            room = length if patterns[length] else -emptiest[0]
            size, sequence, available = patterns[room].pop()
            count, used = min(available, counts[length] - rank), min(length, room)
            plan.append((length, rank, count, sequence, size - room, used, counts[length - used]))
            if used < length:
                counts[length - used] += count
            keep(room - used, size, sequence, count)
            keep(room, size, sequence + count, available - count)
            rank += count
    return np.array(sorted(plan), np.int64).reshape(-1, 7)


PARTS = "array<struct<start: long, length: long, sequence_id: long, offset: long>>"


def places(plan: np.ndarray) -> Callable[..., Column]:
    """A column function that looks up the parts of a piece, by its length and rank."""
    keys = plan[:, 0] << 48 | plan[:, 1]

    @F.arrow_udf(PARTS)
    def parts(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (length, rank))
        n, row, start, found = len(length), np.arange(len(length)), np.zeros(len(length), np.int64), []
        while len(row):
            at = np.searchsorted(keys, length << 48 | rank, "right") - 1
            _, first, _, sequence, offset, used, rest = plan[at].T
            found.append((row, start, used, sequence + rank - first, offset))
            left = used < length
            row, start, length, rank = row[left], (start + used)[left], (length - used)[left], (rest + rank - first)[left]
        row, *columns = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 5
        order = np.argsort(row, kind="stable")
        names = ["start", "length", "sequence_id", "offset"]
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[order], np.arange(n + 1)).astype(np.int32)),
                                        pa.StructArray.from_arrays([pa.array(c[order]) for c in columns], names))

    return parts


def pack_by_histogram(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Training sequences from all texts, of ``capacity`` ids or, for the last few, of a power of two.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty and is
    the closing id alone. Documents longer than a sequence are cut, and so are some others to fill
    sequences whole. Rows that share an id, or have none, are packed like all others. No rows give
    none. ``tokenizer_file`` is read by Spark, from any file system. Returns one row per piece:
    ``doc_id``, its ``doc_tokens``, ``start`` and ``length`` of the piece there, its ``ids`` as
    little-endian 32-bit integers, ``sequence_id`` and ``offset``.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer_file, capacity, end).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)

    blocks = pieces.groupBy("block", "length").agg(F.count("*").alias("n"))
    counts = [0] * (capacity + 1)
    for length, n in blocks.groupBy("length").agg(F.sum("n")).collect():  # one row per length at most
        counts[length] = n
    before = F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n")
    ranked = pieces.join(blocks.select("block", "length", before.alias("before")), ["block", "length"])
    part = F.explode(places(shortest_pack_first(counts, capacity))("length", F.col("before") + F.col("place"))).alias("part")
    return ranked.select("doc_id", "doc_tokens", "start", "ids", part).select(
        "doc_id", "doc_tokens", (F.col("start") + F.col("part.start")).alias("start"), "part.length",
        F.expr("substring(ids, cast(part.start * 4 + 1 AS int), cast(part.length * 4 AS int))").alias("ids"),
        "part.sequence_id", "part.offset")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of a document with the checksum of its ids and its place in a training sequence."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_by_histogram(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
