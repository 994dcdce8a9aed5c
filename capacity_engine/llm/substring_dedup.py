"""Passages that repeat across documents, found by relative Lempel-Ziv parsing.

Documents are parsed in the order of their ids against a reference block that
holds the earlier ones: at each word the parser takes a factor, the longest match
that continues an indexed window, or steps over the word. Factors long enough are
duplicate spans; where one ends, the windows across its boundary are looked up one
by one, as they can match elsewhere in the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.llm.arrays import SpanHash, gather, runs, slices, words
from capacity_engine.llm.repeats import SLICE_BYTES, removed_symbols, repeated_windows, word_symbols

WINDOW = 50  # words
GRAM = 8  # words that lead copies of a window to the same task


def parse_against_block(symbols: np.ndarray, length: np.ndarray, doc: np.ndarray, window: int) -> np.ndarray:
    """Which windows of the pieces lie in a factor from a piece of a smaller document."""
    ends = np.cumsum(length)
    windows = length - window + 1
    first = np.cumsum(windows) - windows
    found = np.zeros(int(windows.sum()), bool)
    hashes = SpanHash(symbols).every(window)
    block: dict[int, tuple[int, int]] = {}  # window hash: where it starts, where its piece ends
    waiting: list[tuple[int, int, list[int]]] = []  # pieces of the document at hand join the block after it
    current = None
    for piece in np.argsort(doc, kind="stable").tolist():
        if doc[piece] != current:
            for start, end, codes in waiting:
                for k, code in enumerate(codes):
                    block.setdefault(code, (start + k, end))
            waiting, current = [], doc[piece]
        end = int(ends[piece])
        start = end - int(length[piece])
        codes = hashes[start:end - window + 1].tolist()
        waiting.append((start, end, codes))
        at = 0
        while at < len(codes):
            source = block.get(codes[at])
            if source is not None:
                size = min(end - start - at, source[1] - source[0])
                differs = symbols[start + at:start + at + size] != symbols[source[0]:source[0] + size]
                factor = int(differs.argmax()) if differs.any() else size
                if factor >= window:
                    found[first[piece] + at:first[piece] + at + factor - window + 1] = True
                    at += factor - window
            at += 1
    return found


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that an earlier document also has.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are what stands
    between white space (space, tab and line breaks), unchanged; a null text has
    none. Windows are judged on the input, so a removal does not save a later copy.
    Rows without a ``doc_id`` have no place in the order and are left out; rows
    that share one are no copies of each other. Returns ``doc_id``, ``n_words``,
    ``removed`` (maximal runs of words, as start and end) and ``kept`` (the other
    words, joined by one space).
    """
    spans = repeated_windows(docs, word_symbols, window, GRAM, parse_against_block)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            data, start, end, _, bounds = words(batch["text"])
            gone = removed_symbols(batch["spans"], bounds, window)
            run_start, run_end = runs(gone, bounds)
            lists = np.searchsorted(run_start, bounds).astype(np.int32)
            base = np.repeat(bounds[:-1], np.diff(lists))
            kept = np.flatnonzero(~gone)
            row = np.searchsorted(bounds, kept, "right")
            space = np.append(row[1:] == row[:-1], False)[:len(kept)]
            size = end[kept] - start[kept] + space
            text = gather(np.append(data, np.uint8(0x20)), start[kept], size)
            text[np.cumsum(size)[space] - 1] = 0x20
            at = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(kept, bounds)]
            pairs = pa.StructArray.from_arrays([pa.array(run_start - base), pa.array(run_end - base)], ["start", "end"])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(bounds)), pa.ListArray.from_arrays(lists, pairs),
                pa.Array.from_buffers(pa.string(), len(batch), [
                    None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(text))]),
            ], ["doc_id", "n_words", "removed", "kept"])

    return spans.mapInArrow(remove, "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in passages of earlier documents, and a digest of the rest."""
    found = drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
