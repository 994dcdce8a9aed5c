import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from capacity_engine.llm.histogram_packing import pack_by_histogram, shortest_pack_first

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sizes_of_sequences(rows):
    """Sizes of all sequences, whose pieces must follow one another without a gap."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
    return [sum(n for _, n in places) for places in sequences.values()]


def test_pieces_give_back_all_ids_without_padding(spark):
    """Made-up texts: empty, without words, very long, and many of the same length."""
    rng = random.Random(1)
    texts = [None, "", " \n", "word " * 9000, "<|endoftext|>", *["same length"] * 300,
             *(" ".join(rng.choices(["It's", "é", "漢字", "12", "..."], k=rng.randrange(900))) for _ in range(300))]
    docs = spark.createDataFrame([(k, t, 3) for k, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    rows = pack_by_histogram(docs, TOKENIZER_FILE, 512, 2).collect()

    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    tokenizer.encode_special_tokens = True
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found[r.doc_id]) and r.length * 4 == len(r.ids)
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert dict(found) == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for k, t in enumerate(texts)}
    assert all(r.doc_tokens == len(found[r.doc_id]) for r in rows)

    sizes = sizes_of_sequences(rows)
    short = [n for n in sizes if n < 512]
    assert max(sizes) == 512 and len(set(short)) == len(short) and all(n & (n - 1) == 0 for n in short)


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "c")], "doc_id long, text string")
    rows = pack_by_histogram(docs, TOKENIZER_FILE).collect()
    assert sum(r.length for r in rows) == 3 + 3 + 2 and sum(sizes_of_sequences(rows)) == 8
    assert pack_by_histogram(docs.limit(0), TOKENIZER_FILE).count() == 0


def test_plan_depends_on_the_capacity_alone():
    rng = random.Random(2)
    counts = [0, *(rng.choice([0, 1, 5, 300]) for _ in range(256))]
    for times in (1, 1000):
        plan = shortest_pack_first([n * times for n in counts], 256)
        pieces, sequences = sum(counts) * times, sum(n * count for n, count in enumerate(counts)) * times / 256
        cut = plan[plan[:, 5] < plan[:, 0], 2].sum()
        assert len(plan) < 256 * 8
        assert plan[:, 2].sum() == pieces + cut and cut < sequences
