"""The whole pipeline over a few documents made up for the test."""

import random

import corpus_pipeline


def sentence(draw, words, n):
    return " ".join(draw.choice(words) for _ in range(n))


def test_keeps_one_of_each_text_and_packs_it(spark, tmp_path):
    draw = random.Random(7)
    words = {"en": ["river", "stone", "walking", "through", "other", "winter", "house", "think", "bright", "garden"],
             "de": ["über", "straße", "zwischen", "nicht", "schön", "jahr", "möglich", "gegen", "brücke", "zeit"]}
    docs = [(k, sentence(draw, words[lang], 120), lang, "web", 0) for k in range(100) for lang in ["en" if k % 2 else "de"]]
    near = docs[0][1].rsplit(" ", 1)[0] + " zeit"
    docs += [(200, docs[1][1].replace(" ", "\n"), "en", "web", 0),  # equal but for white space
             (201, near, "de", "web", 0), (202, None, "en", "web", 0), (203, "12 34", "en", "web", 0), docs[2]]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == list(range(100))
    assert len({(row.doc_id, row.piece) for row in pieces}) == len(pieces)
