import hashlib
import random
from collections import defaultdict

import pytest

from capacity_engine.llm import conversation_trie
from capacity_engine.llm.conversation_trie import ZFastTrie, shared_openings, two_fattest


def expected(conversations):
    """Every prefix compared with every conversation."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if conversations[i] == node)
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def random_conversations(seed):
    """Made-up turns of few kinds, so that many openings agree; some conversations are long, equal or have no turns."""
    rng = random.Random(seed)
    known = [()]
    for _ in range(150):
        old = rng.choice(known)
        more = tuple((rng.choice(["user", "model", ""]), rng.choice(["", "é", "hi", "long " * 9])) for _ in range(rng.choice([0, 0, 1, 2, 5, 60])))
        known.append(old[:rng.randrange(len(old) + 1)] + more)
    return dict(enumerate(known, 8_000))


@pytest.mark.parametrize("batch", [40, 500_000])
def test_openings_equal_a_comparison_of_all(spark, monkeypatch, batch):
    monkeypatch.setattr(conversation_trie, "BATCH", batch)
    monkeypatch.setattr(conversation_trie, "IDS", 7)
    conversations = random_conversations(1)
    turns = [(c, t or None, role or None, text or None, "x") for c, all_turns in conversations.items() for t, (role, text) in enumerate(all_turns)]
    random.Random(2).shuffle(turns)
    schema = "conv_id long, turn long, role string, text string, node string"
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    rows = shared_openings(spark.createDataFrame(turns, schema).repartition(5), ids).collect()
    assert sorted((tuple(r) for r in rows), key=str) == expected(conversations)


def test_no_rows_and_rows_without_a_conversation(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert shared_openings(spark.createDataFrame([], schema)).count() == 0
    rows = shared_openings(spark.createDataFrame([(None, 1, "user", "a"), (5, 1, "user", "a"), (5, 1, "user", "a")], schema)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in rows) == [(5, 0, 1), (5, 1, 1), (5, 2, 1)]


def test_handles_find_the_exit_node():
    trie = ZFastTrie()
    stored = [tuple(turns) for turns in random_conversations(3).values()]

    def path(turns):
        return [turns[:d] for d in range(len(turns) + 1)]

    trie.root.path = [()]
    for k, turns in enumerate(stored):
        trie.insert(path(turns), k)
    for turns in random_conversations(4).values():
        on_path = [n for n in trie.nodes if n.end <= len(turns) and n.path[n.end] == turns[:n.end]]
        assert trie.exit_node(path(turns)) is max(on_path, key=lambda n: n.end)
    assert len(trie.nodes) <= 2 * len(set(stored)) + 1


def test_two_fattest_number():
    for low in range(40):
        for high in range(low + 1, 41):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)
