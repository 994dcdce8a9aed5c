import random
import re
from collections import Counter

import pytest

from capacity_engine.llm.licenses import TEXTS, known_licenses, scan_licenses


def text_of(name: str) -> str:
    return (TEXTS / f"{name}.txt").read_text("utf-8")


def test_notices_are_found_where_they_stand(spark):
    """Made-up texts with a notice as a line, a paragraph, and the whole text."""
    rng = random.Random(1)
    filler = " ".join(rng.choices(["été", "la", "tor", "under", "the"], k=300))
    mit = text_of("MIT")
    rows = [(1, f"{filler}\nreleased under the MIT  license\n{filler}"), (2, f"{filler}\n\n{mit}\n\n{filler}"), (3, mit.replace("Software", "software")),
            (4, filler), (5, None), (6, ""), (7, "This file is licensed under something else entirely, version 3.")]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, licenses string")
    got = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert {d: {x.license for x in found} for d, found in got.items()} == {1: {"MIT"}, 2: {"MIT"}, 3: {"MIT"}, 4: set(), 5: set(), 6: set(), 7: set()}
    place = got[1][0]
    assert rows[0][1].encode()[place.start:place.end] == b"released under the MIT  license" and place.dice == 1
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_are_found_within_and_across_lines(spark):
    """Made-up texts with a notice inside a longer line, and with a licence in three paragraphs."""
    filler = " ".join(random.Random(2).choices(["tor", "under", "the", "la"], k=300))
    mit = text_of("MIT")
    split = mit.replace("conditions: The", "conditions:\n\nThe").replace("Software. THE", "Software.\n\nTHE")
    line = "This project is licensed under the MIT License."
    docs = spark.createDataFrame([(1, f"{filler}\n\n{split}\n\n{filler}"), (2, f"{filler}\n{line}"), (3, filler)], "doc_id long, text string")
    got = {r.doc_id: [x.license for x in r.licenses] for r in scan_licenses(docs).collect()}
    assert split.count("\n\n") == 2 and got == {1: ["MIT"], 2: ["MIT"], 3: []}


@pytest.mark.parametrize("name", sorted(file.name.removesuffix(".txt") for file in TEXTS.glob("*.txt")))
def test_whole_licences_are_listed_once(spark, name):
    """Each licence in the middle of a made-up text, then twice in a row, and in one line."""
    filler = " ".join(random.Random(3).choices(["tor", "under", "the", "la"], k=300))
    text = text_of(name)
    rows = [(1, f"{filler}\n{text}\n{filler}"), (2, f"{text}\n{text}"), (3, f"{filler} {' '.join(text.split())} {filler}")]
    got = {r.doc_id: [x.license for x in r.licenses] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [name], 2: [name, name], 3: [name]}


def test_short_notices_tell_versions_apart(spark):
    """Made-up sentences."""
    lines = {"Released under the MIT License.\n": ["MIT"], "It is available under the terms of the MIT license": ["MIT"],
             "under the GNU General Public License, version 2 or the Apache License 2.0": ["GPL-2.0"],
             "under the GNU General Public License, version 1": [], "under the GNU Affero General Public License, version 3": ["AGPL-3.0"],
             "Under the BSD 3-Clause License, under CC BY-SA 4.0, under CC BY 4.0": ["BSD-3-Clause", "CC-BY-SA-4.0", "CC-BY-4.0"],
             "The MIT License is short.": []}
    found = scan_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert [[x.license for x in r.licenses] for r in sorted(found)] == list(lines.values())


def expected(text: str, templates: list[tuple[str, str]], dice: float) -> list[tuple[str, float, int, int]]:
    """Every line, paragraph, text and window compared with every template."""
    places = [m.span() for m in re.finditer(r"[a-z]+", text)]
    spans = {(0, len(text))} | {m.span() for m in re.finditer(r"[^\n]+", text)} | {m.span() for m in re.finditer(r"(?:[^\n]|(?<!\n)\n(?!\n))+", text)}
    inside = [[k for k, (a, b) in enumerate(places) if a >= start and b <= end] for start, end in spans]
    inside = {(found[0], len(found)) for found in inside if len(found) > 1}
    pairs = lambda words: Counter(zip(words, words[1:]))
    all_found = []
    for t, (name, template) in enumerate(templates):
        own = pairs(template.split())
        size = own.total()
        for first, count in inside | {(k, size + 1) for k in range(len(places) - size)}:
            shared = (pairs([text[a:b] for a, b in places[first:first + count]]) & own).total()
            value = 2 * shared / (size + count - 1)
            if value >= (1 if size <= 12 else dice):
                all_found.append(((size + count - 1) / 2 - 2 * shared, -value, t, first, count))
    used, kept = set(), []
    for _, value, t, first, count in sorted(all_found):
        if not used & set(range(first, first + count)):
            used |= set(range(first, first + count))
            kept.append((first, templates[t][0], round(-value, 9), places[first][0], places[first + count - 1][1]))
    return [found[1:] for found in sorted(kept)]


def test_notices_equal_brute_force(spark):
    """Made-up words; templates with repeated bigrams, one twice under two names, and copies with changed words."""
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "b", "c", "d", "e", "f"])
    long = " ".join(word() for _ in range(24))
    templates = [("long", long), ("other", " ".join(word() for _ in range(18))), ("same", long), ("short", "a b a b")]
    rows = []
    for n in range(150):
        parts = []
        for _ in range(rng.randint(0, 5)):
            words = rng.choice(templates)[1].split() if rng.random() < 0.7 else [word() for _ in range(rng.randint(1, 20))]
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(["", "g", "a b"])
            parts.append(" ".join(words) + rng.choice(["\n", "\n\n", " ", ". "]))
        rows.append((n % 140, "".join(parts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id, [(x.license, round(x.dice, 9), x.start, x.end) for x in r.licenses]) for r in scan_licenses(docs, templates, 0.8).collect())
    want = sorted((n, expected(text, templates, 0.8)) for n, text in rows)
    assert got == want and sum(len(found) for _, found in want) > 150


def test_very_long_texts(spark):
    """A made-up text of six million letters with a notice at its end."""
    docs = spark.createDataFrame([(1, "under the " * 600_000 + "MIT license")], "doc_id long, text string")
    assert [x.license for x in scan_licenses(docs).first().licenses] == ["MIT"]
