"""Byte-level BPE encoding and decoding with recursive DuckDB queries in each task.

A task splits its texts into words and encodes each distinct word once. The words'
tokens are rows of a table; every step of the recursion joins neighbours with the
merge table and contracts the leftmost pair of the least rank in each word, until no
word has a pair left. Ordered aggregation turns token rows into ids and back into
bytes.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import tempfile
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.llm.arrays import SPACE, SpanHash, gather, slices, utf8

# How texts are split before merging; contractions, then letters, digits and signs
# with at most one space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 4 << 20
LONG_WORD = 200  # bytes
WORDS_AT_ONCE = 32_768  # in a query, whose steps slow down once its tables leave the processor's cache
IDS_AT_ONCE = 1 << 18  # that are decoded in a query
KNOWN_BYTES = 200 << 20  # of encoded parts a worker keeps before it starts anew

# White space beyond ASCII: texts that hold it are split as a whole.
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

ENCODE = """
WITH RECURSIVE step(word, pos, next, id, open) AS (
  SELECT word, pos, next, id, true FROM start
  UNION ALL
  (WITH live AS (SELECT * FROM step WHERE open),
   best AS (
     SELECT l.word, min(rank * 4294967296 + l.pos) AS code, arg_min(r.pos, rank * 4294967296 + l.pos) AS gone,
            arg_min(r.next, rank * 4294967296 + l.pos) AS next
     FROM live l JOIN live r ON l.next = r.pos JOIN merges ON pair = l.id * 65536 + r.id
     GROUP BY l.word)
   SELECT live.word, pos, CASE WHEN pos = code % 4294967296 THEN best.next ELSE live.next END,
          CASE WHEN pos = code % 4294967296 THEN code // 4294967296 ELSE id END, code IS NOT NULL
   FROM live LEFT JOIN best ON live.word = best.word
   WHERE gone IS NULL OR pos <> gone)
)
SELECT word, list(id ORDER BY pos) AS ids, string_agg(hex, '' ORDER BY pos) AS decoded
FROM step JOIN vocabulary USING (id) WHERE NOT open GROUP BY word ORDER BY word
"""

DECODE = """
SELECT string_agg(hex, '' ORDER BY pos) AS decoded
FROM tokens JOIN vocabulary USING (id) GROUP BY part ORDER BY part
"""


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one long word; the same contractions, with the pairs in a heap.

    The recursion copies a word's tokens at every step, which for long words takes
    time and memory with the square of their length.
    """
    end, before = list(range(1, len(word) + 1)), list(range(-1, len(word)))

    def pair(left: int) -> tuple[int, int, int] | None:
        right = end[left]
        rank = ranks.get(word[left:end[right]]) if right < len(word) else None
        return None if rank is None else (rank, left, end[right])

    heap = [p for p in map(pair, range(len(word))) if p]
    heapq.heapify(heap)
    alive = bytearray(b"\1" * len(word))
    while heap:
        found = heapq.heappop(heap)
        left = found[1]
        if not alive[left] or pair(left) != found:
            continue
        alive[end[left]] = 0
        end[left] = found[2]
        if end[left] < len(word):
            before[end[left]] = left
        for start in (before[left], left):
            if start >= 0 and (p := pair(start)):
                heapq.heappush(heap, p)
    return [ranks[word[k:end[k]]] for k in range(len(word)) if alive[k]]


class WordEncoder:
    """Encodes lists of distinct words by one query each."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length[list(ranks.values())] = [len(t) for t in ranks]
        pairs = [(ranks[t[:k]] * 65536 + ranks[t[k:]], rank) for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        spill = os.path.join(tempfile.gettempdir(), f"byte-bpe-{os.getpid()}")
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": "256MB", "temp_directory": spill})
        for name, columns, kinds in (("merges", zip(*pairs), ("pair", "rank")),
                                     ("vocabulary", ((t.hex() for t in ranks), ranks.values()), ("hex", "id"))):
            self.con.register("given", pa.table(dict(zip(kinds, map(pa.array, map(list, columns))))))
            self.con.execute(f"CREATE TABLE {name} AS SELECT * FROM given")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        out = []
        for first in range(0, len(ids), IDS_AT_ONCE):
            some = ids[first:first + IDS_AT_ONCE]
            pos = np.arange(len(some))
            self.con.register("tokens", pa.table({"part": pos // 1024, "pos": pos, "id": some}))
            out += self.con.sql(DECODE).to_arrow_table()["decoded"].to_pylist()
        return bytes.fromhex("".join(out))

    def encode(self, distinct: list[bytes]) -> list[tuple[list[int], bytes]]:
        """Ids of each word, and the bytes that the ids stand for."""
        out, merged, settled = {}, [], {}
        for word in distinct:
            if word in self.ranks:
                settled[word] = [self.ranks[word]]
            elif len(word) > LONG_WORD:
                settled[word] = merge_long(word, self.ranks)
            else:
                merged.append(word)
        if settled:
            ids = np.array([i for found in settled.values() for i in found])
            decoded, end = self.decode(ids), 0
            for word, found in settled.items():
                size = int(self.length[found].sum())
                out[word], end = (found, decoded[end:end + size]), end + size
        for words in (merged[k:k + WORDS_AT_ONCE] for k in range(0, len(merged), WORDS_AT_ONCE)):
            size = np.array([len(w) for w in words])
            pos = np.arange(size.sum())
            after = pos + 1
            after[np.cumsum(size) - 1] = -1
            ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
            self.con.register("start", pa.table({"word": np.repeat(np.arange(len(size)), size), "pos": pos,
                                                 "next": after, "id": ids}))
            found = self.con.sql(ENCODE).to_arrow_table()
            out |= {w: (i, bytes.fromhex(d)) for w, i, d in zip(words, found["ids"].to_pylist(), found["decoded"].to_pylist())}
        return [out[word] for word in distinct]


def split_parts(text: pa.Array, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where parts of the texts start that can be split and encoded on their own.

    A part is a stretch without white space, with the one space before it, or the
    white space that is left over. The split pattern never matches across parts.
    """
    inside, edge = ~SPACE[data], np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = edge[:-1] | (~inside & before)
    words = np.flatnonzero(inside & ~before & ~edge[:-1])
    starts[words - 1] = True
    starts[words[data[words - 1] != 0x20]] = True
    whole = pc.match_substring_regex(pc.fill_null(text, ""), WIDE_SPACE).to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(whole):
        starts[bounds[row] + 1:bounds[row + 1]] = False
    return np.flatnonzero(starts)


class Parts:
    """Encoded parts by the hash of their text: ids and decoded bytes, each end to end."""

    def __init__(self, encoder: WordEncoder):
        self.encoder = encoder
        self.split = regex.compile(SPLIT.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.forget()

    def forget(self) -> None:
        self.codes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.decoded = np.zeros(0, np.int32), np.zeros(0, np.uint8)
        self.ids_end, self.decoded_end = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def missing(self, codes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.codes, codes)
        return np.flatnonzero(np.append(self.codes, np.uint64(0))[at] != codes) if len(self.codes) else np.arange(len(codes))

    def add(self, codes: np.ndarray, texts: list[str]) -> None:
        """``codes``: sorted, and none of them known."""
        pieces = [[word.encode() for word in self.split.findall(text)] for text in texts]
        words = list(dict.fromkeys(word for piece in pieces for word in piece))
        found = dict(zip(words, self.encoder.encode(words)))
        ids = [[i for word in piece for i in found[word][0]] for piece in pieces]
        decoded = [b"".join([found[word][1] for word in piece]) for piece in pieces]
        at = np.searchsorted(self.codes, codes)
        self.place = np.insert(self.place, at, np.arange(len(codes)) + len(self.codes))
        self.codes = np.insert(self.codes, at, codes)
        self.ids = np.concatenate([self.ids, np.array([i for part in ids for i in part], np.int32)])
        self.decoded = np.concatenate([self.decoded, np.frombuffer(b"".join(decoded), np.uint8)])
        self.ids_end = np.append(self.ids_end, self.ids_end[-1] + np.cumsum([len(part) for part in ids], dtype=np.int64))
        self.decoded_end = np.append(self.decoded_end, self.decoded_end[-1] + np.cumsum([len(part) for part in decoded], dtype=np.int64))

    def rows(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Ids and bytes of each row, given the parts of all rows and the rows' bounds among them."""
        place = self.place[np.searchsorted(self.codes, codes)]
        out = []
        for values, end in ((self.ids, self.ids_end), (self.decoded, self.decoded_end)):
            size = end[place + 1] - end[place]
            at = np.concatenate([[0], np.cumsum(size)])[bounds].astype(np.int32)
            out.append((at, gather(values, end[place], size)))
        (at, ids), (byte_at, data) = out
        return (pa.ListArray.from_arrays(at, pa.array(ids)),
                pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(byte_at), pa.py_buffer(data)]))


@functools.lru_cache(1)
def parts_of_worker(content: bytes) -> Parts:
    """What a Python worker has encoded; its later tasks go on from there."""
    return Parts(WordEncoder(read_ranks(content)))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of each text and the bytes they decode to.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``rank_file`` is read
    by Spark, from any file system. A null or empty text has no ids. No text counts
    as a special token. Rows are encoded one by one, whatever their ids. Returns
    ``doc_id``, ``ids`` and ``decoded``.
    """
    spark = docs.sparkSession
    content = spark.read.format("binaryFile").load(rank_file).first()["content"]
    shared = spark.sparkContext.broadcast(bytes(content))  # a vocabulary: some 50,000 entries

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = parts_of_worker(shared.value)
        for batch in slices(batches, "text", SLICE_BYTES):
            if parts.codes.nbytes * 2 + parts.ids.nbytes + parts.decoded.nbytes > KNOWN_BYTES:
                parts.forget()
            data, bounds = utf8(batch["text"])
            start = split_parts(batch["text"], data, bounds)
            end = np.append(start[1:], len(data))[:len(start)]
            codes = SpanHash(data).of(start, end)
            new = parts.missing(codes)
            if len(new):
                distinct, first = np.unique(codes[new], return_index=True)
                raw = data.tobytes()
                parts.add(distinct, [raw[start[k]:end[k]].decode() for k in new[first]])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *parts.rows(codes, np.searchsorted(start, bounds))],
                                             ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text they decode to."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), rank_file)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
