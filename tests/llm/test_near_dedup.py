import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from capacity_engine.llm.components import connected_components
from capacity_engine.llm.embedding_dedup import WINDOW, linked_vectors, prefix_bits
from capacity_engine.llm.near_dedup import bag_signatures, bags, near_duplicates


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    return (a & b).total() / max(1, (a | b).total())


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(1)
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(20, 60)] + [(3, 3)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    edges = [e for e in edges if e[0] != e[1]]
    assert got == components({n for e in edges for n in e}, edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_signatures_estimate_weighted_similarity():
    texts = ["a b c d e f g h i j " * 3 + "k l m n o p q", "a b c d e f g h i j " * 2 + "k l m n o p q r s t u v"]
    row, shingle, count, _ = bags(pa.array(texts))
    one, two = bag_signatures(row, shingle, count, 2, 20_000)
    assert abs((one == two).mean() - similarity(*map(bag, texts))) < 0.015


def test_groups_equal_brute_force(spark):
    """Made-up texts with copies, near copies at different distances, short and empty ones."""
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(3000)]
    texts = [None, "", " ", "one", "one", "one two", "x " * 300, "x " * 290]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randrange(60, 300))
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    sets = {d: bag(t) for d, t in rows}
    edges = [(a, b) for a in sets for b in sets if a < b and similarity(sets[a], sets[b]) >= 0.8]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, code int").repartition(3)
    got = near_duplicates(docs).collect()
    assert {r.doc_id: r.group_id for r in got} == components(sets, edges) and len(got) == len(rows)
    assert all(r.kept == (r.doc_id == r.group_id) for r in got)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_many_texts_just_over_and_under_the_threshold(spark):
    """Made-up variants of one text, more than a block holds, of which most pairs are not similar enough."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(3000)]
    base, texts = rng.choices(vocabulary, k=200), []
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randrange(2, 9)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    sets = dict(enumerate(map(bag, texts)))
    edges = [(a, b) for a in sets for b in sets if a < b and similarity(sets[a], sets[b]) >= 0.8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = components(sets, edges)
    assert len(set(expected.values())) > 5
    assert {r.doc_id: r.group_id for r in near_duplicates(docs, block_rows=40).collect()} == expected


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 32))
    near = base[:30] + rng.standard_normal((30, 32)) * rng.uniform(0.05, 0.4, (30, 1))
    vectors = [*base.tolist(), *near.tolist(), *base[:5].tolist(), *base[:5].tolist(), (base[7] * 1e-200).tolist()]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] + [1.0] * 31, [1.0, 2.0]]
    unit = np.array(vectors) / np.abs(vectors).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    expected = components(range(len(vectors) + len(odd)), np.argwhere(np.triu(close, 1)).tolist())
    rows = spark.createDataFrame([(k, v, 5) for k, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, first int")
    got = {r.vec_id: r for r in linked_vectors(rows.repartition(4)).collect()}
    assert {k: r.component_id for k, r in got.items()} == expected
    assert [got[k].n_links for k in range(len(got))] == [*(close.sum(1) - 1), *[0] * len(odd)]
    assert linked_vectors(rows.where(F.lit(False))).count() == 0


def test_links_of_a_group_larger_than_a_window_and_a_block(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.standard_normal(16) + rng.standard_normal((700, 16)) * 0.24, rng.standard_normal((300, 16))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    assert 100 < np.median(close.sum(1)[:700]) < 690
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in linked_vectors(rows).collect()}
    assert [got[k].n_links for k in range(1000)] == (close.sum(1) - 1).tolist()
    assert {k: r.component_id for k, r in got.items()} == components(range(1000), np.argwhere(np.triu(close, 1)).tolist())


def test_pairs_in_a_dense_topic_are_linked(spark):
    """Made-up vectors around one direction, of which some have a twin just near enough."""
    rng = np.random.default_rng(5)

    def near(vectors, cosine):
        noise = rng.standard_normal(vectors.shape)
        noise -= (noise * vectors).sum(1, keepdims=True) * vectors
        return cosine * vectors + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)

    topic = near(np.tile(np.eye(1, 64), (6000, 1)), math.sqrt(0.88))
    vectors = np.concatenate([topic, near(topic[:600], 0.952)])
    expected = (vectors @ vectors.T >= 0.95).sum(1) - 1
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in linked_vectors(rows).collect()}
    assert expected.sum() >= 1200 and [got[k] for k in range(len(vectors))] == expected.tolist()


def test_only_dense_topics_share_long_prefixes():
    """Made-up vectors: hardly any ordinary one shares its prefix with more than a window, most of a dense topic do."""
    rng = np.random.default_rng(6)
    ordinary = rng.standard_normal((20_000, 64))
    topic = np.eye(1, 64) * 20 + rng.standard_normal((20_000, 64))
    for vectors, least, most in ((ordinary, 0, 0.02), (topic, 0.5, 1)):
        bits = prefix_bits(len(vectors), WINDOW)
        sides = vectors @ rng.standard_normal((64, bits)) > 0
        _, where, size = np.unique(sides @ (1 << np.arange(bits)), return_inverse=True, return_counts=True)
        assert least <= (size[where] > WINDOW).mean() <= most


def test_shingles_of_many_texts_need_little_memory():
    texts = pa.array([" ".join(f"w{(i * 7 + j) % 900}" for j in range(2000)) for i in range(800)])
    tracemalloc.start()
    row, shingle, count, code = bags(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * texts.nbytes
    for i in (0, 399, 799):
        _, shingles, counts, codes = bags(texts[i:i + 1])
        assert (shingle[row == i] == shingles).all() and (count[row == i] == counts).all() and code[i] == codes[0]
