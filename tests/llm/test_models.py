import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from capacity_engine.llm import language_id, quality
from capacity_engine.llm.language_id import held_out, identify_language
from capacity_engine.llm.quality import score_quality


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = identify_language(docs, docs.where(~held_out())).join(docs, "doc_id").where(held_out()).toPandas()
    assert len(found) > 150 and (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert found["accepted"].mean() > 0.99


def test_unlearned_scripts_and_languages_are_rejected(spark, data_root):
    """Spanish is left out of learning; the sentences in other scripts are made up for the test."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    other = spark.createDataFrame([(-1, "Этого языка никто не учил, поэтому текст нужно отвергнуть.", "ru"),
                                   (-2, "Αυτή τη γλώσσα δεν την έχει μάθει κανείς", "el"), (-3, "この言語は誰も学習していません", "ja")], docs.schema)
    found = identify_language(docs.union(other), docs.where("lang <> 'es'")).join(docs.union(other), "doc_id").toPandas()
    accepted = found.groupby("lang")["accepted"].mean()
    assert not accepted[["ru", "el", "ja"]].any() and accepted["es"] < 0.05
    assert (accepted[["en", "fr", "de"]] > 0.98).all()


def test_rare_languages_are_learned(spark, data_root):
    """Three Spanish documents among many others; a uniform draw of so few rows would have none of them."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang").where("length(text) > 500")
    spanish = docs.where("lang = 'es'").orderBy("doc_id")
    many = docs.where("lang <> 'es'").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20))))
    labelled = many.select(F.expr("doc_id * 20 + copy").alias("doc_id"), "text", "lang").union(spanish.limit(3))
    found = identify_language(spanish, labelled, sample_rows=200).toPandas()
    assert len(found) > 30 and (found["lang_pred"] == "es").mean() > 0.95


def chance(texts: list[str], alphabet: int, before: str, letter: str) -> float:
    """Interpolated Kneser-Ney by its definition, counted anew from one language's texts."""
    size = len(before) + 1
    found = [(text[k - 1:k], text[k:k + size]) for text in texts for k in range(len(text) - size + 1)]
    grams = [g for _, g in found] if size == language_id.ORDER else [g for p, g in {x for x in found if x[0]}]
    after = [g[-1] for g in grams if g[:-1] == before]
    lower = chance(texts, alphabet, before[1:], letter) if before else 1 / alphabet
    if not after:
        return lower
    cut = language_id.DISCOUNT
    return max(after.count(letter) - cut, 0) / len(after) + cut * len(set(after)) / len(after) * lower


def test_models_equal_their_definition(monkeypatch):
    """Made-up words of few letters; texts are scored in stretches shorter than they are."""
    rng = random.Random(7)
    texts = {name: ["".join(rng.choices(kinds, k=30)).strip() for _ in range(6)] for name, kinds in (("one", "aabc d "), ("two", "abbxy "))}
    texts = {name: [" ".join(t.split()) for t in some] for name, some in texts.items()}
    models = language_id.fit([t for some in texts.values() for t in some], [name for name, some in texts.items() for _ in some])
    assert models.alphabet == len(set("abcdxy ")) + 1
    monkeypatch.setattr(language_id, "CELLS", 14)
    asked = ["abc dab", "", "xyxyb", "q", "a qab", "dcba" * 9]
    entropy, size = models.entropy(pa.array(asked))
    assert size.tolist() == [len(t) for t in asked]
    for k, text in enumerate(asked):
        for column, name in enumerate(models.languages):
            cost = -sum(np.log(chance(texts[name], models.alphabet, text[max(0, i - language_id.ORDER + 1):i], text[i])) for i in range(len(text)))
            assert np.isclose(entropy[k, column] * len(text), cost, rtol=1e-4)


def test_memory_is_bounded_for_many_languages():
    """A hundred made-up languages and a text of a million letters."""
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefgh ", k=300)) for _ in range(100)]
    models = language_id.fit(texts, [f"l{k}" for k in range(100)])
    tracemalloc.start()
    entropy, _ = models.entropy(pa.array(["".join(rng.choices("abcdefgh ", k=1000)) * 1000]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.isfinite(entropy).all() and peak < 250 << 20


def test_odd_texts_have_a_language(spark):
    schema = "doc_id long, text string, lang string, score int"
    rows = [(1, "el perro come", "es", 1), (2, "the dog eats", "en", 1), (3, None, "en", 1), (4, " 12 !", None, 1), (4, "", "en", 1)]
    docs = spark.createDataFrame(rows, schema)
    got = identify_language(docs, docs).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in got)[2:] == [(3, "und"), (4, "und"), (4, "und")]
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in identify_language(docs, docs.where("lang IS NULL")).collect()} == {"und"}
    assert identify_language(docs.limit(0), docs.limit(0)).count() == 0


def test_quality_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "quality")
    found = score_quality(docs, docs.join(labels.where(~held_out()), "doc_id")).join(labels, "doc_id").where(held_out()).toPandas()
    good, bad = (found["score"][found["quality"] == k].to_numpy() for k in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "\n"), (2, "x")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, odd.selectExpr("doc_id", "text", "cast(null AS int) quality")).collect())


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(1)
    machine = quality.Machine(rng.normal(size=30), rng.normal(size=(30, 4)))
    index, value = rng.integers(0, 30, 9), rng.normal(size=9)
    expected = machine.weights[index] @ value + sum(
        machine.factors[index[a]] @ machine.factors[index[b]] * value[a] * value[b] for a in range(9) for b in range(a))
    assert np.isclose(machine.sums(np.array([0, 9]), index, value)[0][0], expected)
