"""Spelling variants against comparing every two words.  All words are made up."""

import random
import re
from collections import Counter

from logweir.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def every_pair(n):
    out, forms = {}, {}
    for word in n:
        near = [other for other in n if other != word and one_edit(word, other)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        if best is not None and n[best] >= 10 * n[word]:
            forms[word] = best
        out[word] = len(near)

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n[w], out[w], n.get(forms.get(w))) for w in n}


def edited(word, pick):
    i, letter = pick.randrange(len(word) + 1), pick.choice("abcé")
    return pick.choice([word[:i] + letter + word[i:], word[:i] + word[i + 1:], word[:i] + letter + word[i + 1:]])


def made_up_counts():
    pick = random.Random(5)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab", "babababa", "z" * 70, "z" * 71, "a", "b", "ab"}
    words |= {"".join(pick.choice("abcé") for _ in range(pick.randrange(1, 14))) for _ in range(150)}
    for _ in range(3):
        words |= {edited(w, pick) for w in sorted(words)} - {""}
    return {w: pick.choice([2, 2, 3, 20, 21, 30, 200, 2000, 20000]) for w in sorted(words)}


def test_variants_match_every_pair(spark):
    counts = made_up_counts()
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(counts)
    assert set(rows) == every_pair(counts)


def test_one_large_group_is_compared_in_blocks(spark):
    alphabet = [chr(c) for c in range(0x61, 0x61 + 26)]
    counts = {f"prefix{a}{b}suffix": 2 + i for i, (a, b) in enumerate((a, b) for a in alphabet for b in alphabet)}
    found = spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == 676 and {r.n_near for r in found} == {50}
    assert {(r.word, r.near) for r in found} >= {("prefixaasuffix", "prefixzasuffix"), ("prefixzzsuffix", "prefixzysuffix")}


def test_word_counts(spark):
    texts = [None, "", "Straße Übergang uebergang ÜBERGANG", "überganǵ abcdefg4abcdefg ABCDEFG", "x" * 9000, "x" * 9000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = Counter(w.encode().lower().decode() for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 7)
    found = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert found == {w: n for w, n in want.items() if n >= 2} and "abcdefg" in found
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).collect() == []
