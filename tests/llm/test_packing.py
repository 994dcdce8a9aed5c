import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from capacity_engine.llm import packing

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_and_places(spark):
    """Made-up texts with contractions, odd white space, marks that combine, and strings of special tokens."""
    rng = random.Random(1)
    bits = ["It's", "don't", "ΣΑΣ", "é", "́x", "<|endoftext|>", "漢字", "12", "...", " ", "a b", "\x1c", "İ"]
    texts = [None, "", " \n", "word " * 5000, *(" \n\t"[rng.randrange(3)].join(rng.choices(bits, k=rng.randrange(400))) for _ in range(60))]
    docs = spark.createDataFrame([(k, t, 3) for k, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    rows = packing.pack_documents(docs, TOKENIZER_FILE).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    tokenizer.encode_special_tokens = True
    expected = set()
    for doc, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start:start + 2048], "<u4")
            expected.add((doc, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    assert check_places(rows, 2048) == -(-sum(r.length for r in rows) // 2048)
    assert packing.pack_documents(docs.limit(0), TOKENIZER_FILE).count() == 0


def test_islands_fill_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "ISLAND", 150)
    rng = random.Random(2)
    pieces = [(k % 900, k // 900, rng.choice([1, 40, 333, 700, 1025, 2048, rng.randrange(1, 2048)])) for k in range(1800)]
    rows = packing.pack(spark.createDataFrame(pieces, "doc_id long, piece int, length long")).collect()
    assert sorted((r.doc_id, r.piece, r.length) for r in rows) == sorted(pieces)
    together = packing.best_fit([], list(range(len(pieces))), [p[2] for p in pieces], 2048)
    assert check_places(rows, 2048) <= len(together) * 1.01


def test_crossover_keeps_every_piece_once():
    rng = random.Random(3)
    length = [rng.randrange(1, 90) for _ in range(300)]
    one = packing.best_fit([], list(range(300)), length, 100)
    two = packing.best_fit([], rng.sample(range(300), 200), length, 100)
    child = packing.inject(one, two[:40], length, 100)
    assert sorted(i for b in child for i in b) == list(range(300))
    assert all(b in child or any(set(b) < set(c) for c in child) for b in two[:40])
    assert max(sum(length[i] for i in b) for b in child) <= 100
