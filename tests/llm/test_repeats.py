import random
import re

import numpy as np
import pytest

from capacity_engine.llm.repeats import by_document, cut_pieces, found_in, span_codes
from capacity_engine.llm.substring_dedup import drop_repeated_passages


def covered(sequences: dict, window: int) -> dict:
    """By brute force: which symbols a window covers that also starts in a smaller document."""
    first = {}
    for doc in sorted(sequences):
        for i in range(len(sequences[doc]) - window + 1):
            first.setdefault(tuple(sequences[doc][i:i + window]), doc)
    out = {}
    for doc, symbols in sequences.items():
        gone = [False] * len(symbols)
        for i in range(len(symbols) - window + 1):
            if first[tuple(symbols[i:i + window])] < doc:
                gone[i:i + window] = [True] * window
        out[doc] = gone
    return out


def texts(seed: int) -> list[tuple[int, str | None]]:
    """Made-up texts that share passages, with copies, periodic runs, empty texts and odd characters."""
    rng = random.Random(seed)
    vocabulary = ["la", "tor", "élan", "mi", "zu", "qu'il", "x", "漢字", "ever", "no-one"]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randrange(20, 130))) for _ in range(6)]
    out = [(1, None), (2, ""), (3, " \n\t "), (4, "ab " * 400), (900, "ab " * 300 + "c"), (901, "a" * 300), (5, "a" * 500)]
    for doc in rng.sample(range(10, 900), 60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(vocabulary, k=rng.randrange(1, 90)))
                 for _ in range(rng.randrange(1, 6))]
        out.append((doc, rng.choice([" ", "\n", "  "]).join(parts)))
    return [*out, (902, out[-1][1]), (903, out[-2][1])]


def with_extra_columns(spark, rows):
    return spark.createDataFrame([(d, t, "x", 1, None) for d, t in rows],
                                 "doc_id long, text string, spans string, part int, found string").repartition(5)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_equal_brute_force(spark, seed):
    rows = texts(seed)
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    expected = covered(words, 50)
    got = drop_repeated_passages(with_extra_columns(spark, rows)).collect()
    assert sorted(r.doc_id for r in got) == sorted(expected)
    for r in got:
        gone = expected[r.doc_id]
        assert r.n_words == len(gone) and sum(s.end - s.start for s in r.removed) == sum(gone)
        assert r.kept == " ".join(w for w, g in zip(words[r.doc_id], gone) if not g)


def test_pieces_are_few_and_equal_windows_share_a_key():
    rng = np.random.default_rng(6)
    passage = rng.integers(97, 123, 3000).astype(np.uint8)
    text = np.concatenate([rng.integers(97, 123, 777).astype(np.uint8), passage])
    keys = []
    for symbols in (passage, text):
        key, _, _, count = cut_pieces(symbols, np.array([0, len(symbols)]), 50, 28)
        assert len(key) < len(symbols) / 14
        keys.append(np.repeat(key, count))
    assert (keys[0] == keys[1][777:]).all()


def test_pieces_found_travel_in_one_row_for_each_part():
    doc = np.arange(5000) % 1000 - 3
    codes = span_codes(np.arange(5000), np.full(5000, 128), 2, 77)
    sent = found_in(doc, codes, 8)
    assert sent.num_rows == 8
    rows = [r for b in by_document([sent]) for r in b.to_pylist()]
    assert {r["doc_id"]: sorted(np.frombuffer(r["spans"], np.int64)) for r in rows} == {d: sorted(codes[doc == d]) for d in set(doc)}
