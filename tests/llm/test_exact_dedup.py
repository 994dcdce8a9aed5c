import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from capacity_engine.llm.exact_dedup import exact_duplicates

# Made-up rows: copies that differ in white space, ties, null and empty texts.
ROWS = [(9, "a b c"), (4, "abc"), (3, "ab\tc"), (8, "a  bc"), (5, None), (2, ""), (1, " \n"), (7, " abc"),
        (6, "été " * 3000), (0, "été" * 3000), (10, "x"), (11, "x"), (12, "ABC")]


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc))
    return {doc: (min(g)[1], len(g), doc == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, doc in g}


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(F.md5(text), 1, 0)], ids=["md5", "colliding"])
def test_groups_hold_equal_texts_only(spark, content_hash):
    docs = spark.createDataFrame([(d, t, "h", 1) for d, t in ROWS], "doc_id long, text string, hash string, size int")
    got = exact_duplicates(docs.repartition(3), content_hash).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(ROWS)
    assert len(got) == len(ROWS)


def test_null_and_repeated_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    got = exact_duplicates(spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], schema)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("3", "3", 3, True), ("3", "3", 3, True), ("None", "3", 3, False), ("None", "None", 1, True)]
    assert exact_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    plan = exact_duplicates(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
