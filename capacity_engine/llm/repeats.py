"""Windows that also occur in an earlier document, over a whole corpus.

A window is a fixed number of consecutive symbols (bytes or words) of one
document; it is repeated if the same symbols also start somewhere in a document
with a smaller id. Windows are brought together without shipping each of them:

1. Every document is cut into *pieces*: runs of windows with the same leading
   k-gram, whose hash is the piece's key. A window's own symbols say which of its
   k-grams leads, so equal windows have equal keys, and all copies of a window meet
   in the task that owns the key. Only the key, a hash of the piece and its place travel.
2. A piece that an earlier document has word for word is repeated. A piece whose
   key no other document has is not. What is left, pieces with the same key and
   different surroundings, is cut from the text and compared symbol by symbol by
   a ``finder``, the part in which the operators differ.

No key can overload a task: copies within a batch are settled before the
shuffle, and the pieces of a key with very many different surroundings travel as
single windows, each under its own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_engine.llm.arrays import SpanHash, gather, mix, rows_of, slices, utf8, words

SLICE_BYTES = 4 << 20
MAX_WINDOWS = 128  # in a piece; periodic text would otherwise give pieces without a bound
CROWDED = 1000  # different pieces under one key
SHORT = 5  # symbols, at least, of the k-gram whose place in a window says which longer one leads it
GATHERED = 10_000  # documents in a batch
REPEATED, OPEN, SPREAD = 0, 1, 2

Finder = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def byte_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return utf8(column)


def word_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, _, _, hashes, bounds = words(column)
    return hashes, bounds


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, by the first one's position."""
    least, size = values, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return least


def leading_grams(hashes: SpanHash, window: int, gram: int) -> np.ndarray:
    """The hash of the k-gram that leads each window.

    Its place is that of the window's smallest shorter gram, modulo the number of places.
    So it changes less often along a text than the smallest k-gram does, and pieces are longer.
    """
    places = window - gram + 1
    short = min(gram, SHORT) + max(0, gram - SHORT) % places
    # Of equal grams the first one counts: where it stands fills the lower half.
    low = np.uint64(0xFFFFFFFF)
    values = hashes.every(short) & ~low
    values |= np.arange(len(values), dtype=np.uint64)
    least = (sliding_min(values, window - short + 1) & low).astype(np.int64)
    first = np.arange(len(least))
    return hashes.every(gram)[first + (least - first) % places]


def cut_pieces(symbols: np.ndarray, bounds: np.ndarray, window: int, gram: int):
    """Key, hash, start and number of windows of each piece."""
    if len(symbols) < window:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    hashes = SpanHash(symbols)
    lead = leading_grams(hashes, window, gram)
    room = np.repeat(bounds[1:], np.diff(bounds))[:len(lead)] - np.arange(len(lead))
    starts = np.flatnonzero(room >= window)
    lead = lead[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (lead[1:] != lead[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    since = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
    first = np.flatnonzero(since % MAX_WINDOWS == 0)
    count, start = np.diff(np.append(first, len(starts))), starts[first]
    return lead[first], hashes.of(start, start + count + window - 1), start, count


def later_copies(code: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which entries have their code in a document with a smaller id."""
    if not len(code):
        return np.zeros(0, bool)
    order = np.argsort(code)
    code = code[order]
    new = np.ones(len(code), bool)
    new[1:] = code[1:] != code[:-1]
    first = np.flatnonzero(new)
    least = np.minimum.reduceat(doc[order], first)[np.cumsum(new) - 1]
    later = np.zeros(len(code), bool)
    later[order] = doc[order] > least
    return later


def planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones, and so on, which compress better in a shuffle."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def packed(part: np.ndarray, doc: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part, in which every column holds its entries' values; of ``doc``, the steps."""
    order = np.argsort(part, kind="stable")
    part, doc = part[order], doc[order]
    first = np.flatnonzero(np.diff(part, prepend=-1))
    spans = list(zip(first, np.append(first[1:], len(part))))
    arrays = [pa.array(part[first], pa.int32()),
              pa.array([planes(np.diff(doc[a:b], prepend=0)) for a, b in spans], pa.binary())]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([planes(values[a:b]) for a, b in spans], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["part", "doc", *columns])


def documents_of(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.int64))


def unpacked(rows: list, dtype) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *(np.frombuffer(x, dtype) for x in rows)])


def joined(rows: list, dtype) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *rows])


def home(doc: np.ndarray, parts: int) -> np.ndarray:
    """The part that gathers what is found in a document."""
    return (mix(doc.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def span_codes(start: np.ndarray, count: np.ndarray, kind=REPEATED, part: int = 0) -> np.ndarray:
    """Start, part, kind and number of windows (up to ``MAX_WINDOWS``) of pieces, in 64 bits each."""
    low = np.asarray(part << 10 | np.asarray(kind) << 8 | count.astype(np.int64), np.int64)
    return start.astype(np.int64) << 32 | low


def found_in(doc: np.ndarray, codes: np.ndarray, parts: int) -> pa.RecordBatch:
    """Pieces found, on their way to the part that gathers their document's."""
    order = np.argsort(doc, kind="stable")
    return packed(home(doc[order], parts), doc[order], {"spans": codes[order]})


def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document, with the codes of all pieces found in it."""
    docs, codes = [], []
    for batch in batches:
        docs += [documents_of(x) for x in batch["doc"].to_pylist()]
        codes += [from_planes(x, np.int64) for x in batch["spans"].to_pylist()]
    doc, codes = joined(docs, np.int64), joined(codes, np.int64)
    order = np.argsort(doc, kind="stable")
    doc, codes = doc[order], codes[order]
    new = np.ones(len(doc), bool)
    new[1:] = doc[1:] != doc[:-1]
    first = np.flatnonzero(new)
    for k in range(0, len(first), GATHERED):
        some = first[k:k + GATHERED + 1]
        ends = some[1:] if len(some) > GATHERED else np.append(some[1:], len(doc))
        some = some[:len(ends)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[some]), pa.array([codes[a:b].tobytes() for a, b in zip(some, ends)], pa.binary())],
            ["doc_id", "spans"])


SENT = "part int, doc binary, key binary, hash binary, start binary, count binary"
CUT = "part int, doc binary, start binary, count binary, known binary, symbols binary"
FOUND = "part int, doc binary, spans binary"


def repeated_windows(docs: DataFrame, symbols, window: int, gram: int, finder: Finder) -> DataFrame:
    """Each document's text with its ``spans``, the codes of pieces found in it.

    Those of kind ``REPEATED`` say which windows an earlier document has. Use
    :func:`removed_symbols` to read them.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            column, bounds = symbols(batch["text"])
            key, hash_, start, count = cut_pieces(column, bounds, window, gram)
            row = rows_of(start, bounds)
            doc, start = batch["doc_id"].to_numpy()[row], start - bounds[row]
            part, key, hash_ = (key >> np.uint64(32)) % np.uint64(parts), key.astype(np.uint32), hash_.astype(np.uint32)
            known = later_copies(key.astype(np.uint64) << np.uint64(32) | hash_, doc)
            # Settled copies no longer need their key's task; they go along with their document.
            part = np.where(known, home(doc, parts), part.astype(np.int64)) * 2 + known
            yield packed(part, doc, {"key": key, "hash": hash_, "start": start.astype(np.int32),
                                     "count": count.astype(np.uint8)})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"key": np.uint32, "hash": np.uint32, "start": np.int32, "count": np.uint8}
        rows = {c: [] for c in ("doc", *types)}
        part = 0
        for batch in batches:
            for row in batch.to_pylist():
                values = {"doc": documents_of(row["doc"])} | {c: from_planes(row[c], t) for c, t in types.items()}
                if row["part"] % 2:
                    yield found_in(values["doc"], span_codes(values["start"], values["count"]), parts)
                else:
                    part = row["part"] // 2
                    for c in rows:
                        rows[c].append(values[c])
        doc = joined(rows.pop("doc"), np.int64)
        key, hash_, start, count = (joined(rows.pop(c), t) for c, t in types.items())
        if not len(doc):
            return
        code = key.astype(np.uint64) << np.uint64(32) | hash_
        order = np.argsort(code)
        code, doc, start, count = code[order], doc[order], start[order], count[order]
        new_key, new = np.ones(len(code), bool), np.ones(len(code), bool)
        new[1:] = code[1:] != code[:-1]
        new_key[1:] = code[1:] >> np.uint64(32) != code[:-1] >> np.uint64(32)
        group, first = np.cumsum(new_key) - 1, np.flatnonzero(new_key)
        later = doc > np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]
        variants = np.bincount(group, new)[group]
        shared = (np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first))[group]
        kind = np.where(later, REPEATED, np.where(variants > CROWDED, SPREAD, OPEN))
        keep = later | (shared & (variants > 1))
        if keep.any():
            yield found_in(doc[keep], span_codes(start[keep], count[keep], kind[keep], part), parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            row, part, start, count, kind = read_spans(batch["found"])
            if not (kind != REPEATED).any():
                continue
            column, bounds = symbols(batch["text"])
            ok = within(row, start, count + window - 1, bounds)
            row, part, start, count, kind = (x[ok] for x in (row, part, start, count, kind))
            doc, place = batch["doc_id"].to_numpy()[row], start + bounds[row]
            spread = kind == SPREAD
            each = np.repeat(np.flatnonzero(spread), count[spread])
            offset = np.arange(len(each)) - np.repeat(np.cumsum(count[spread]) - count[spread], count[spread])
            single = place[each] + offset
            hashes = SpanHash(column).of(single, single + window) if len(single) else np.zeros(0, np.uint64)
            known = later_copies(hashes, doc[each])
            opened = kind == OPEN
            doc = np.concatenate([doc[opened], doc[each]])
            part = np.concatenate([part[opened], np.where(known, home(doc[len(doc) - len(each):], parts),
                                                          (hashes % np.uint64(parts)).astype(np.int64))])
            place = np.concatenate([place[opened], single])
            start = np.concatenate([start[opened], start[each] + offset])
            count = np.concatenate([count[opened], np.ones(len(each), np.int64)])
            known = np.concatenate([np.zeros(opened.sum(), bool), known])
            order = np.argsort(part, kind="stable")
            part, doc, place, start, count, known = (x[order] for x in (part, doc, place, start, count, known))
            first = np.flatnonzero(np.diff(part, prepend=-1))
            for a, b in zip(first, np.append(first[1:], len(part))):
                length = np.where(known[a:b], 0, count[a:b] + window - 1)
                values = (doc[a:b], start[a:b].astype(np.int32), count[a:b].astype(np.int32), known[a:b],
                          gather(column, place[a:b], length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part[a]], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in values)],
                    ["part", "doc", "start", "count", "known", "symbols"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {c: [] for c in ("doc", "start", "count", "known", "symbols")}
        for batch in batches:
            for c, values in rows.items():
                values += batch[c].to_pylist()
        kind = np.uint8 if symbols is byte_symbols else np.uint64
        doc, start, count, known, column = (unpacked(rows.pop(c), t) for c, t in (
            ("doc", np.int64), ("start", np.int32), ("count", np.int32), ("known", bool), ("symbols", kind)))
        if not len(doc):
            return
        if known.any():
            yield found_in(doc[known], span_codes(start[known], count[known]), parts)
        doc, start, count = doc[~known], start[~known], count[~known]
        if not len(doc):
            return
        hit = finder(column, count + window - 1, doc, window)
        piece = np.repeat(np.arange(len(doc)), count)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        before = np.concatenate([[False], hit[:-1]]) & (offset > 0)
        begin = np.flatnonzero(hit & ~before)
        after = np.concatenate([hit[1:], [False]]) & (np.append(offset[1:], 0) > 0)
        end = np.flatnonzero(hit & ~after)
        if len(begin):
            yield found_in(doc[piece[begin]], span_codes(start[piece[begin]] + offset[begin], end - begin + 1), parts)

    def gathered(found: DataFrame, name: str) -> DataFrame:
        return (found.repartitionById(parts, F.col("part")).mapInArrow(by_document, "doc_id long, spans binary")
                .withColumnRenamed("spans", name).hint("shuffle_hash"))

    judged = gathered(docs.mapInArrow(send, SENT).repartitionById(parts, F.expr("part div 2").cast("int"))
                      .mapInArrow(judge, FOUND), "found")
    # The text is exchanged once: both joins below read the same shuffle.
    compared = (docs.join(judged, "doc_id", "left").mapInArrow(cut, CUT)
                .repartitionById(parts, F.col("part")).mapInArrow(match, FOUND))
    none = F.lit(b"")
    return (docs.join(judged, "doc_id", "left").join(gathered(compared, "more"), "doc_id", "left")
            .select("doc_id", "text", F.concat(F.coalesce("found", none), F.coalesce("more", none)).alias("spans")))


def within(row: np.ndarray, start: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which spans lie in their row; rows that share an id get each other's spans."""
    return start + length <= (bounds[1:] - bounds[:-1])[row]


def read_spans(spans: pa.Array):
    """Row, part, start, windows and kind of each piece in a column of codes."""
    rows = pc.fill_null(spans, b"").to_pylist()
    row = np.repeat(np.arange(len(rows)), np.array([len(x) // 8 for x in rows], np.int64))
    codes = np.frombuffer(b"".join(rows), np.int64)
    return row, codes >> 10 & 0x3FFFFF, codes >> 32, codes & 0xFF, codes >> 8 & 3


def removed_symbols(spans: pa.Array, bounds: np.ndarray, window: int) -> np.ndarray:
    """Which symbols a repeated window covers."""
    row, _, start, count, kind = read_spans(spans)
    repeated = (kind == REPEATED) & within(row, start, count + window - 1, bounds)
    start = (start + bounds[row])[repeated]
    depth = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + count[repeated] + window - 1, -1)
    return np.cumsum(depth[:-1]) > 0
