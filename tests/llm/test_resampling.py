import hashlib
import math
import random
import re
import zlib
from collections import Counter

from capacity_engine.llm.resampling import radix_places, resampled

SCHEMA = "doc_id long, text string, score string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, target, buckets, percent, least_words, seed):
    """The same figures, counted word by word."""
    count = [Counter(zlib.crc32(w.encode()) % buckets for t in texts for w in words(t)) for texts in ([t for _, t in docs], target)]
    total = [c.total() for c in count]

    def gain(word):
        s, t = (c[zlib.crc32(word.encode()) % buckets] for c in count)
        return math.floor(1000 * math.log((t + 1) * (total[0] + buckets) / ((s + 1) * (total[1] + buckets))))

    rows = []
    for doc, text in docs:
        found = words(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[:len(able) * percent // 100])}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_draw_equals_a_count_word_by_word(spark):
    """Made-up texts, some of them empty, very long or without letters; few buckets make many ties."""
    rng = random.Random(1)
    pool = ["It's", "ΣΑΣ", "é", "漢字", "12", "...", "A-b_c", "\x7f", "naïve", "x" * 70, *"abcdefgh"]
    docs = [(rng.randrange(10**6) * 2 + 1 if k % 2 else k, " ".join(rng.choices(pool[k % 7:], k=rng.choice([0, 3, 25, 60])))) for k in range(400)]
    docs += [(10**7, None), (10**7 + 1, ""), (10**7 + 2, "word É " * 200_000)]
    target = ["a b é", None, "漢字 12 12", "zebra"]
    rows = resampled(spark.createDataFrame([(*d, "x") for d in docs], SCHEMA).repartition(5),
                     spark.createDataFrame([(t,) for t in target], "text string"), 30, 10, 50, 7).collect()
    assert sorted(rows, key=lambda r: r[0]) == expected(docs, target, 50, 30, 10, 7)


def test_null_and_repeated_ids_and_no_rows(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    docs = [(3, "a " * 20, "")] * 2 + [(None, "b " * 20, "")] * 2
    rows = resampled(spark.createDataFrame(docs, SCHEMA), target, percent=100).collect()
    assert sorted(r.rank for r in rows) == [1, 2, 3, 4] and Counter(r.doc_id for r in rows) == {3: 2, None: 2}
    one = spark.createDataFrame([(8, "b " * 20, "")], SCHEMA).repartition(3)
    assert resampled(one, target, percent=100).first().rank == 1
    assert resampled(spark.createDataFrame([], SCHEMA), target).count() == 0
    assert resampled(spark.createDataFrame(docs, SCHEMA), target.limit(0)).count() == 4


def test_radix_places_are_those_of_a_sort(spark):
    rng = random.Random(4)
    ends = [-2**63, 2**63 - 1, 0, -1]
    rows = [(k, rng.choice([1, 1, 1, -5, rng.randrange(1000)]), rng.choice([*ends, rng.randrange(-2**40, 2**40)])) for k in range(2000)]
    frame = spark.createDataFrame(rows, "row long, a long, b long").repartition(3)
    places = dict(map(tuple, radix_places(frame, ["a", "b"], block=100).collect()))
    assert sorted(places.values()) == list(range(2000))
    assert [r[1:] for r in sorted(rows, key=lambda r: places[r[0]])] == sorted(r[1:] for r in rows)
