import os
import random

import pytest
import tiktoken

from capacity_engine.llm.byte_bpe import SPLIT, WordEncoder, encode_texts, merge_long, read_ranks

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    with open(RANK_FILE, "rb") as file:
        ranks = read_ranks(file.read())
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), ranks


def made_up_texts() -> list[str | None]:
    """Made-up texts: contractions, every kind of white space, odd signs and long words."""
    rng = random.Random(3)
    bits = ["it's", "'s", " 'll", "''d", "don't", "naïve", "漢字かな", "١٢٣", "42", "--", "<|endoftext|>", "🙂👍", "é",
            "thanonontioniner", " ", "  ", "\n", "\n\n ", "\t", "\r\n", " ", "　", "  ", " \n", "\x1c", "\x85", "\x00", "."]
    texts = ["".join(rng.choices(bits, k=rng.randrange(1, 40))) for _ in range(400)]
    return [None, "", " ", "\n", "a" * 5000, "ab" * 150 + " x", "word " * 2000, *texts]


def test_ids_and_decoded_text_equal_the_reference(spark, reference):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = encode_texts(docs.repartition(4), RANK_FILE).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.ids == reference[0].encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_long_words_are_merged_in_the_same_order(reference):
    rng = random.Random(4)
    for _ in range(200):
        word = "".join(rng.choices("thenoaiu", k=rng.randrange(2, 60)))
        assert merge_long(word.encode(), reference[1]) == reference[0].encode_ordinary(word)


def test_no_rows(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), RANK_FILE).count() == 0


def test_bytes_come_from_the_ids(reference, monkeypatch):
    """Words that are one token, long, or merged by the query: with a wrong vocabulary, all decode wrongly."""
    monkeypatch.setattr("capacity_engine.llm.byte_bpe.IDS_AT_ONCE", 100)
    encoder, words = WordEncoder(reference[1]), [b" the", b"ab" * 4000, b"xqzjk", b"a"]
    assert [decoded for _, decoded in encoder.encode(words)] == words
    encoder.con.execute("UPDATE vocabulary SET hex = upper(repeat('2e', length(hex) // 2))")
    assert [decoded for _, decoded in encoder.encode(words)] == [b"." * len(w) for w in words]
