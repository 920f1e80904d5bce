"""Benchmark passages in documents against looking at every place.  All texts are made up."""

import random
import re

import pytest

from logweir.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def every_place(docs, items):
    out = []
    for doc, text in docs:
        words, hit, ids = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            size = min(10, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == own[i:i + size]:
                        hit |= set(range(at, at + size))
                        ids |= {str(item)} - {"None"}
        out.append((doc, len(words), len(hit), sorted(ids)))
    return sorted(out, key=repr)


def sample():
    pick = random.Random(3)
    letters = ["x", "Yy", "z9", "é", "ÉÀ", "ss", "漢字"]

    def text(n):
        return "".join(pick.choice(letters) + pick.choice([" ", "\n", "-", "'", ". "]) for _ in range(n))

    items = [(i, text(pick.choice([11, 13, 25]))) for i in range(12)]
    items += [(20, "one two three"), (21, "Solo"), (22, None), (23, " .. "), (None, "nameless item"), (4, "again four"),
              (24, "a a a a a a a a a a a a"), (25, "p q r s t u v"), (20, "one two three"), (100, items[0][1])]
    docs = [(i, text(40)) for i in range(20)]
    docs += [(30 + i, text(5) + p + text(5)) for i, (_, p) in enumerate(items) if p]
    docs += [(60 + i, " ".join(words_of(p)[:9]) + " end") for i, (_, p) in enumerate(items) if p]
    docs += [(90, None), (91, ""), (92, "SOLO"), (92, "SOLO"), (93, "a " * 30), (94, "one two three one two three"),
             (None, "one two three"), (95, (items[0][1] + " x " + items[1][1]) * 3), (96, "p q r s t u")]
    return docs, items


def test_passages_match_every_place(spark):
    docs, items = sample()
    rows = contamination.find_contamination(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, row int"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, hash int")).collect()
    found = sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows), key=repr)
    assert found == every_place(docs, items)
    assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in rows)


@pytest.mark.parametrize("no_docs, no_items", [(True, False), (False, True)])
def test_empty_tables(spark, no_docs, no_items):
    docs = spark.createDataFrame([] if no_docs else [(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([] if no_items else [(1, "a b")], "item_id long, text string")
    rows = contamination.find_contamination(docs, items).collect()
    assert [(r.doc_id, r.n_hit, r.spans, r.item_ids) for r in rows] == ([] if no_docs else [(1, 0, [], [])])
