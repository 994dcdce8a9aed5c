"""Packing documents into training sequences with a grouping genetic algorithm.

A solution is a set of sequences. Crossover injects well-filled sequences of one
solution into another, takes out the sequences that hold the same pieces, and puts the
displaced pieces where they fit best. Each island evolves its own share of the pieces.
Sequences that are full settle; the pieces of the others move on to fewer islands,
together with the islands' best patterns, until little room is left.
"""

from __future__ import annotations

import bisect
import functools
import math
import os
import random
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from capacity_engine.llm.arrays import gather, slices, words
from capacity_engine.session import checkpoint_root

CAPACITY = 2048
END = 0  # id that closes a document
ISLAND = 4_000  # pieces, about
ISLANDS_A_TASK = 16  # at most, about
POPULATION, GENERATIONS = 5, 8
ELITES = 64  # patterns that an island passes on
SLICE_BYTES = 4 << 20
KNOWN_IDS = 30_000_000  # ids of distinct words a worker keeps before it starts anew


class WordIds:
    """Token ids of distinct words, by the words' hashes.

    The tokenizer drops white space and never joins tokens across it, so a text's ids
    are those of its words in a row.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.codes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.end = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids end to end, and how many each word has."""
        if len(self.ids) > KNOWN_IDS:
            self.forget()
        at = np.searchsorted(self.codes, codes)
        new = np.flatnonzero(np.append(self.codes, np.uint64(0))[at] != codes) if len(self.codes) else np.arange(len(codes))
        if len(new):
            distinct, first = np.unique(codes[new], return_index=True)
            raw = data.tobytes()
            found = [x.ids for x in self.tokenizer.encode_batch_fast(
                [raw[start[k]:end[k]].decode() for k in new[first]], add_special_tokens=False)]
            at = np.searchsorted(self.codes, distinct)
            self.place = np.insert(self.place, at, np.arange(len(distinct)) + len(self.codes))
            self.codes = np.insert(self.codes, at, distinct)
            self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.uint32)])
            self.end = np.append(self.end, self.end[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64))
        place = self.place[np.searchsorted(self.codes, codes)]
        size = self.end[place + 1] - self.end[place]
        return gather(self.ids, self.end[place], size), size


@functools.lru_cache(1)
def ids_of_worker(content: str) -> WordIds:
    """What a Python worker has encoded; its later tasks go on from there."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(content)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids, closed by ``END`` and cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, the checksum of
    the piece's ids as little-endian 32-bit integers.
    """
    spark = docs.sparkSession
    content = bytes(spark.read.format("binaryFile").load(tokenizer_file).first()["content"]).decode()
    shared = spark.sparkContext.broadcast(content)  # a vocabulary: some 50,000 entries

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ids_of_worker(shared.value)
        for batch in slices(batches, "text", SLICE_BYTES):
            data, start, end, codes, bounds = words(batch["text"])
            # Each distinct word is looked up once.
            codes, first, word = np.unique(codes, return_index=True, return_inverse=True)
            ids, size = known.of(data, start[first], end[first], codes)
            ids, size = gather(ids, (np.cumsum(size) - size)[word], size[word]), size[word]
            limits = np.concatenate([[0], np.cumsum(size)])[bounds]
            total = np.diff(limits) + 1
            ids = np.insert(ids, limits[1:], END)
            limits = np.concatenate([[0], np.cumsum(total)])
            count = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            length = np.minimum(total[row] - piece * capacity, capacity)
            at = limits[row] + piece * capacity
            raw = memoryview(ids.astype("<u4").tobytes())
            checks = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length),
                 pa.array(checks, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


Sequences = list[list[int]]


def best_fit(bins: Sequences, items: list[int], length: list[int], capacity: int) -> Sequences:
    """The bins with the items added, longest first, each to the fullest bin that has room."""
    bins = [list(b) for b in bins]
    room = sorted((capacity - sum(length[i] for i in b), k) for k, b in enumerate(bins))
    for item in sorted(items, key=lambda i: -length[i]):
        at = bisect.bisect_left(room, (length[item], -1))
        if at < len(room):
            left, k = room.pop(at)
            bins[k].append(item)
        else:
            left, k = capacity, len(bins)
            bins.append([item])
        if left > length[item]:
            bisect.insort(room, (left - length[item], k))
    return bins


def inject(bins: Sequences, genes: Sequences, length: list[int], capacity: int) -> Sequences:
    """Crossover: the genes as they are, the bins that share none of their pieces, and the rest fitted in."""
    taken = {i for gene in genes for i in gene}
    clean, displaced = list(genes), []
    for b in bins:
        if taken.isdisjoint(b):
            clean.append(b)
        else:
            displaced += [i for i in b if i not in taken]
    return best_fit(clean, displaced, length, capacity)


def instances(patterns: list[tuple[int, ...]], length: list[int]) -> Sequences:
    """Bins made like the patterns, from pieces of the same lengths."""
    spare: dict[int, list[int]] = {}
    for item, n in enumerate(length):
        spare.setdefault(n, []).append(item)
    return [[spare[n].pop() for n in p] for p in patterns if all(len(spare.get(n, ())) >= c for n, c in Counter(p).items())]


def evolve(length: list[int], capacity: int, patterns: list[tuple[int, ...]], seed: int) -> Sequences:
    """The best packing of an island's pieces after some generations."""
    rng = random.Random(seed)
    items = list(range(len(length)))

    def fitness(bins: Sequences) -> tuple[int, int]:
        return -len(bins), sum(sum(length[i] for i in b) ** 2 for b in bins)

    lowest = -(-sum(length) // capacity)
    people = [best_fit([], items, length, capacity)]
    if len(people[0]) > lowest:
        people.append(best_fit(instances(patterns, length), [], length, capacity))
        people[-1] = inject(people[0], people[-1], length, capacity)
        while len(people) < POPULATION:
            early = rng.sample(items, len(items) // 3)
            people.append(inject(people[0], best_fit([], early, length, capacity), length, capacity))
    for _ in range(GENERATIONS):
        people.sort(key=fitness, reverse=True)
        if len(people[0]) <= lowest:
            break
        giver, taker = rng.sample(people[:-1], 2)
        full = sorted(giver, key=lambda b: -sum(length[i] for i in b))[:len(giver) // 2]
        people[-1] = inject(taker, rng.sample(full, -(-len(full) // 2)), length, capacity)
    return max(people, key=fitness)


def island_packer(capacity: int, islands: int, first: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs the pieces of one island. Sequences that aren't full have the id -1, unless it is the ``last`` epoch."""

    def island(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=False, ignore_index=True)
        length, number = group["length"].tolist(), int(group["island"][0])
        patterns = {tuple(p) for elites in group["elites"].dropna() for p in elites}
        bins = evolve(length, capacity, sorted(patterns), number)
        bins.sort(key=lambda b: -sum(length[i] for i in b))
        elites = [[length[i] for i in b] for b in bins if len(b) > 1][:ELITES]
        sequence, offset = np.full(len(group), -1), np.zeros(len(group), np.int64)
        carried = [None] * len(group)
        for k, b in enumerate(bins):
            if last or sum(length[i] for i in b) >= capacity - 1:
                sequence[b] = first + k * islands + number
                offset[b] = np.cumsum([0] + [length[i] for i in b[:-1]])
            elif elites:
                # The first piece that moves on takes along the patterns of the best bins.
                carried[b[0]], elites = elites, None
        return group.assign(sequence_id=sequence, offset=offset, elites=carried).drop(columns="island")

    return island


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces (``doc_id``, ``piece``, ``length`` and any others) into sequences.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow one another
    without a gap and never exceed ``capacity``, unless a single piece does.
    """
    checkpoint_root(pieces.sparkSession)
    columns = pieces.columns
    left = pieces.withColumn("elites", F.lit(None).cast("array<array<int>>")).checkpoint()
    settled, first = [], 0
    for epoch in range(4):
        count = left.count()
        if not count and settled:
            break
        islands = max(1, math.ceil(count / ISLAND))
        last = islands == 1 or epoch == 3
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in left.schema)
        number = F.pmod(F.xxhash64("doc_id", "piece", F.lit(epoch)), F.lit(islands))
        # An island takes long for its few bytes, so Spark must not merge partitions by their size.
        tasks = max(math.ceil(islands / ISLANDS_A_TASK), min(islands, 4 * left.sparkSession.sparkContext.defaultParallelism))
        packed = left.withColumn("island", number).repartition(tasks, "island").groupBy("island").applyInPandas(
            island_packer(capacity, islands, first, last), f"{kinds}, sequence_id long, offset long").checkpoint()
        settled.append(packed.where("sequence_id >= 0").select(*columns, "sequence_id", "offset"))
        left = packed.where("sequence_id < 0").select(*columns, "elites")
        first += (count + 1) * islands
        if last:
            break
    return functools.reduce(DataFrame.union, settled)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences from all texts.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null text counts as
    empty and is the closing id alone. Only documents longer than a sequence are cut.
    Rows that share an id, or have none, are packed like all others. ``tokenizer_file``
    is read by Spark, from any file system. Returns one row per piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    return pack(token_pieces(docs, tokenizer_file, capacity), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of a document with its place in a training sequence."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file)
