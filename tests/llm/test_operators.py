"""The corpus operators on small rows, compared with plain restatements.

All texts, addresses and numbers are made up for the tests.
"""

import base64
import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweir.llm import (ann, bpe, components, langid, licenses, neardup, packing, pii, quality,
                         shingles, urls, warc)

WORDS = ("amber birch cedar dune ember frost grove haze iris jade kelp lark mist nova onyx pine "
         "quartz reed sage thorn umber vale willow xenon yarrow zinc").split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


def documents(spark, texts, **more):
    """Rows with repeated and null ids, and extra columns whose names clash with results."""
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept int, component_id string")


ODD_TEXTS = [None, "", "   \n\t ", "one", "Ünï çödé 漢字 🙂 it's 'quoted' x", "a" * 5000, "!?" * 300, prose(1, 3000)]


# ---- quality ----

def plain_figures(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = list(zip(words, words[1:], words[2:]))
    many, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if many[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_figures_match_a_plain_count(spark):
    texts = ODD_TEXTS + ["a b c a b c a b", "x x x x x", "l\nl\n\nl\n #*$", "a b c d a b c", prose(2, 60) + "\n" + prose(2, 60)]
    rows = quality.judge_quality(documents(spark, texts), []).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert tuple(row[1:6]) == plain_figures(text), text
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)


def test_quality_rejects_texts_unlike_every_language(spark):
    clean = [prose(i, 200) + ". " + "the of and " * 3 for i in range(30)]
    soup = " ".join(w + "###%%%" for w in prose(99, 200).split())
    docs = documents(spark, clean + [soup]).withColumn("lang", F.lit("xx"))
    references = quality.learn_references(docs)
    assert len(references) == 1 and abs(sum(references[0]["chars"]) - 1) < 1e-9
    kept = {r.doc_id for r in quality.good_documents(docs, references).collect()}
    assert kept == set(range(30))
    assert quality.good_documents(docs, references).columns == docs.columns
    assert quality.learn_references(docs.limit(0)) == []


# ---- personal data ----

@pytest.mark.parametrize("text, kinds", [
    ("mail ann.b@mail.example.org now", ["email"]),
    ("@x.org a@b a@b.c@d.e x@@y.z", ["email"]),
    ("at 10.0.0.255, 256.1.1.1 and 1.2.3", ["ip"]),
    ("card 4111 1111-1111 1111 or 4111111111111112", ["card"]),
    ("call +1 (555) 010-9999 or +12", ["phone"]),
    (None, []), ("", []),
])
def test_personal_data_by_kind(text, kinds):
    assert [kind for _, _, kind in pii.find_spans(text)] == kinds


def plain_emails(text):
    return [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]


def test_email_search_equals_the_plain_pattern():
    pick = random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choice("ab@@..- +") for _ in range(25))
        assert [s[:2] for s in pii.find_spans(text) if s[2] == "email"] == plain_emails(text)


def test_a_word_found_only_near_an_address_is_masked_too(spark):
    near = [f"{prose(i, 12)} ask zanzibar at ann@mail.example.org {prose(i + 50, 12)}" for i in range(6)]
    docs = documents(spark, near + [prose(i, 60) for i in range(100, 160)] + [None, ""])
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert all("[EMAIL]" in masked[i] and "zanzibar" not in masked[i] for i in range(6))
    assert all(masked[i] == prose(i + 94, 60) for i in range(6, 66))
    assert masked[66] is None and masked[67] == ""
    report = {r.doc_id: r for r in pii.report_personal_data(docs).collect()}
    assert report[0].n_email == 1 and "term:" in report[0].spans
    assert report[66].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_a_rare_word_beside_an_address_that_occurs_once_is_masked(spark):
    plain = [prose(i, 300) for i in range(300)]
    once = f"{prose(900, 12)} ask zanzibar at ann@mail.example.org"
    copies = [f"{prose(901, 12)} the quagmire of bob@mail.example.org"] * 20
    others = [f"{prose(i, 20)} quagmire" for i in range(1000, 1040)]
    masked = [r.text for r in pii.mask_personal_data(documents(spark, [once, *copies, *others, *plain]))
              .orderBy("doc_id").collect()]
    assert "zanzibar" not in masked[0] and masked[0].startswith(prose(900, 12))
    assert all("quagmire" in text for text in masked[1:61])  # copies of one text prove nothing


def test_disclosing_words_are_masked_wherever_they_occur(spark):
    far = [f"Ngo Zanzibar {prose(i, 60)} ann@mail.example.org {prose(i + 50, 60)} ZANZIBAR" for i in range(8)]
    docs = documents(spark, [*far, f"{prose(3, 20)} zanzibar", *(prose(i, 300) for i in range(10, 310))])
    masked = [r.text for r in pii.mask_personal_data(docs).orderBy("doc_id").limit(9).collect()]
    assert masked[0].startswith("[TERM] [TERM] ") and masked[0].endswith(" [TERM]") and "[EMAIL]" in masked[0]
    assert masked[8] == f"{prose(3, 20)} [TERM]"


def test_rare_words_near_a_single_value_stay_in_other_texts(spark):
    texts = [f"Zanzibar {prose(1, 60)} ann@mail.example.org", f"{prose(3, 20)} zanzibar",
             *(prose(i, 300) for i in range(10, 310))]
    masked = [r.text for r in pii.mask_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0].startswith("[TERM] ") and masked[0].endswith("[EMAIL]")
    assert masked[1:] == texts[1:]


def test_many_failed_addresses_take_linear_time():
    text = " @name.example" * 200_000 + " a@b.example"
    assert pii.find_spans(text) == [(len(text) - 11, len(text), "email")]


# ---- near-duplicates ----

def shingled(text):
    words = (text or "").encode().lower().split()
    return set(zip(*(words[i:] for i in range(5)))) if len(words) >= 5 else ({tuple(words)} if words else set())


def plain_groups(texts, percent):
    sets, group = [shingled(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates_equal_all_pairs(spark):
    texts = list(ODD_TEXTS) + ["ONE", "two words", "Two  Words"]
    for seed in range(12):
        words = prose(seed, 120).split()
        texts.append(" ".join(words))
        for copy in range(seed % 5):
            changed = list(words)
            for k in range(copy + 1):
                changed[(17 * k + 31 * copy) % 120] = f"edit{copy}{k}"
            texts.append(" ".join(changed))
    rows = neardup.near_duplicates(documents(spark, texts), 85).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == plain_groups(texts, 85)
    assert [r.n_shingles for r in rows] == [len(shingled(t)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_one_document_of_each_group_stays(spark):
    a, b = prose(1, 80), prose(2, 80)
    docs = spark.createDataFrame([(3, a, "u"), (3, a, "u"), (4, a, "v"), (4, b, "v"), (None, b, "w"), (5, None, "x")],
                                 "doc_id long, text string, kept string")
    rows = sorted(neardup.without_near_duplicates(docs).collect(), key=str)
    assert sorted((r.doc_id or 0, r.text or "") for r in rows) == sorted([(3, a), (4, b), (0, b), (5, "")])
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "NODES_IN_BLOCK", 4)
    monkeypatch.setattr(neardup, "SHINGLES_IN_BLOCK", 900)
    words = prose(7, 150).split()
    texts = [" ".join([*words[:i], f"new{i}", *words[i:]]) for i in range(0, 150, 7)]
    rows = neardup.near_duplicates(documents(spark, texts), 85).collect()
    assert {r.component_id for r in rows} == {0}


def test_estimates_are_close_to_the_true_similarity():
    words = prose(3, 1000).split()
    a = shingles.shingle_set(" ".join(words))
    b = shingles.shingle_set(" ".join(words[:900]))
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    estimate = shingles.estimated_similarity(*(shingles.registers_of(s)[None, :] for s in (a, b)))[0, 0]
    assert abs(estimate - true) < 0.1


def test_slices_of_long_texts_do_not_change_the_set(monkeypatch):
    text = prose(4, 3000)
    whole = shingles.shingle_set(text)
    monkeypatch.setattr(shingles, "SLICE_BYTES", 100)
    assert np.array_equal(shingles.shingle_set(text), whole) and len(whole) == len(shingled(text))


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 201)] * 2
    found = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_shuffled_chains_take_few_rounds(spark, monkeypatch):
    order = list(range(3000))
    random.Random(2).shuffle(order)
    tables, own = [], components.work_dir
    monkeypatch.setattr(components, "work_dir", lambda *a, **k: tables.append(own(*a, **k)) or tables[-1])
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = components.connected_components(chain).collect()
    assert len(found) == 3000 and {r.component for r in found} == {0}
    assert len(tables) <= 2 * 15  # two for each round


# ---- WARC ----

def test_archives_return_every_page(spark):
    same = "é" * 60  # 120 bytes
    html = [same, None, "short", "short", same, same, "x" * 99, "x" * 99, "\x1f\x8b\x08 WARC/1.1\r\n\r\n" * 30]
    pages = spark.createDataFrame([(i, f"http://a.example.org/{i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.archived_pages(pages).collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == hashlib.sha256(payload).hexdigest()
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 0) if i in (4, 5) else ("response", None))
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_each_range_owns_the_records_that_start_in_it():
    members = [zlib.compressobj(6, zlib.DEFLATED, 31) for _ in range(20)]
    records = [b"WARC/1.1\r\n" + os.urandom(50 * i) for i in range(20)]
    data = b"".join(m.compress(r) + m.flush() for m, r in zip(members, records, strict=True))
    for size in (1, 37, 500, len(data)):
        found = [r for at in range(0, len(data), size)
                 for r in warc.members_in(io.BytesIO(data), at, min(at + size, len(data)))]
        assert found == records
    damaged = data[:30] + b"\0" + data[31:]
    assert len(list(warc.members_in(io.BytesIO(damaged), 0, len(data)))) >= 18


# ---- tokens ----

def test_ids_equal_those_of_the_tokenizer_library(spark):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD_TEXTS + [" " * 999 + "x", "<|endoftext|>", base64.b64encode(os.urandom(999)).decode()]
    rows = bpe.encode_documents(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()


# ---- language ----

def test_languages_of_held_out_texts(spark):
    def text(lang, seed):
        pick = random.Random(seed)
        parts = {"aa": ["kora", "milu", "tesh"], "bb": ["vrix", "snol", "dwep"]}[lang]
        return " ".join("".join(pick.choice(parts) for _ in range(3)) for _ in range(60))

    rows = [(i, text("ab"[i % 2] * 2, i), "ab"[i % 2] * 2) for i in range(80)]
    train = spark.createDataFrame(rows + [(900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    known = langid.fit_dictionaries(train)
    assert set(known) == {"aa", "bb"}
    tests = [text("aa", 500), text("bb", 501).upper(), None, "", "12 345 !!"]
    found = [r.f for r in documents(spark, tests).orderBy("doc_id").select(
        langid.language_of(F.col("text"), known).alias("f")).collect()]
    assert [f.lang_pred for f in found] == ["aa", "bb", "und", "und", "und"]
    assert [f.accepted for f in found] == [True, True, False, False, False]
    assert all(0 <= f.score <= 1 for f in found)


# ---- licences ----

def test_edited_licences_are_found():
    known = {name: licenses._words(text) for name, text in licenses.TEMPLATES.items()}
    text = licenses.TEMPLATES["MIT (full text)"].replace("the Software", "this Program").replace("sublicense,", "")
    found = licenses.find_licenses(prose(1, 500) + " " + text + " " + prose(2, 500), known, 0.8)
    assert [f["license"] for f in found] == ["MIT (full text)"] and 500 <= found[0]["start"] < 510
    scattered = " ".join(f"{w} {prose(i, 40)}" for i, w in enumerate(known["MIT"]))
    assert licenses.find_licenses(scattered, known, 0.8) == []
    assert licenses.find_licenses(None, known, 0.8) == []


def test_a_notice_without_its_rarest_word_is_found():
    known = {"Apache-2.0": licenses._words(licenses.TEMPLATES["Apache-2.0"])}
    text = f"{prose(1, 40)} Licensed under the Apache License, Version 2 {prose(2, 40)} 0 {prose(3, 40)}"
    assert [(f["start"], f["end"]) for f in licenses.find_licenses(text, known, 0.8)] == [(40, 47)]


def test_every_copy_of_a_notice_is_found():
    known = {"MIT": licenses._words(licenses.TEMPLATES["MIT"])}
    twice = "Released under the MIT License.\n" * 2
    text = f"{prose(1, 30)} {twice} {prose(2, 30)} {twice}"
    assert [(f["start"], f["end"]) for f in licenses.find_licenses(text, known, 0.8)] == [
        (30, 35), (35, 40), (70, 75), (75, 80)]


def test_the_closest_licence_is_reported():
    texts = licenses.TEMPLATES | licenses.whole_texts()
    known = {name: licenses._words(text) for name, text in texts.items()}
    for name, text in {**texts, "CC-BY (by code)": "Licensed under CC BY 4.0"}.items():
        found = licenses.find_licenses(f"{prose(1, 30)} {text} {prose(2, 30)}", known, 0.8)
        assert [(f["license"], f["start"]) for f in found] == [(name, 30)], name


def test_alignment_is_a_rising_match():
    pick = random.Random(3)
    for _ in range(200):
        a, b = ([pick.choice(WORDS) for _ in range(pick.randrange(25))] for _ in range(2))
        pairs = licenses.align(a, b)
        assert len(pairs) <= len(licenses.longest(a, b)) and bool(pairs) == bool(set(a) & set(b))
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(x < x2 and y < y2 for (x, y), (x2, y2) in zip(pairs, pairs[1:]))


def test_alignment_keeps_the_most_anchors():
    assert licenses.align("a b x c d".split(), "b a x c y d".split()) == [(1, 0), (2, 2), (3, 3), (4, 5)]
    # Words that repeat in the whole are anchors within a gap.
    assert licenses.align("the a m the b".split(), "the a m the b".split()) == [(i, i) for i in range(5)]


def test_places_exist_where_a_plain_search_finds_one():
    def common(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = list(accumulate(range(1, len(row)), lambda last, j: max(
                last, row[j], row[j - 1] + (x == b[j - 1])), initial=0))
        return row[-1]

    pick, found = random.Random(11), 0
    for _ in range(300):
        own = [pick.choice("abcdefgh") for _ in range(pick.randrange(3, 8))]
        words = [pick.choice("abcdefghij") for _ in range(60)]
        template = licenses.Template("t", own, 0.8)
        places = list(template.places(words, 0, len(words)))
        size = len(own)
        plain = any(common(words[i:i + 2 * size], own) >= template.need for i in range(len(words)))
        assert bool(places) == plain
        assert all(common(words[p["start"]:p["end"]], own) >= template.need for p in places)
        found += plain
    assert 30 < found < 270


# ---- URLs ----

def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    pages = ["http://example.org/es/1", "http://mirror.example.net/1#a", "https://other.example.net/2",
             "http://Sub.Example.org/en/17?q", "http://a.com/de/x", "http://a.com/fr/x", "http://free.example.net/3",
             None, "no scheme", "http://mirror.example.net/1/?utm_source=f"]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(pages)], "page_id long, url string")
    links = spark.createDataFrame([(pages[1], pages[0]), (pages[2], pages[1]), (pages[6], pages[4]), (pages[6], pages[5])],
                                  "url string, target string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(rows, links).collect()}
    assert found == {0: ("example.org/es/", "block"), 1: (None, "block"), 2: (None, "block"),
                     3: ("example.org/en/1", "block"), 4: ("com/de/", "block"), 5: ("com/fr/", "allow"),
                     6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "block")}


def test_links_are_read_from_pages(spark):
    html = ('<link href="https://a.example.net/x" rel="canonical"><META http-equiv=refresh '
            'content="0; url=http://b.example.net/y">')
    pages = spark.createDataFrame([("u", html), ("v", None), ("w", "<p>")], "url string, html string")
    assert sorted(r.target for r in urls.page_links(pages).collect()) == ["http://b.example.net/y", "https://a.example.net/x"]


def test_relative_links_are_read_from_their_page(spark):
    cases = [("/de/1", "http://a.example.net/de/1"), ("//b.example.net/x?a=1&amp;b=2", "http://b.example.net/x?a=1&b=2"),
             ("y?q", "http://a.example.net/p/y?q"), ("../../z/./w", "http://a.example.net/z/w"),
             ("?page=2", "http://a.example.net/p/x?page=2"), ("mailto:someone", None),
             ("https://c.example.net/&AMP;", "https://c.example.net/&"), ("..", "http://a.example.net/")]
    for form in ('<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'):
        pages = spark.createDataFrame([("http://a.example.net/p/x?old#top", form.format(t)) for t, _ in cases],
                                      "url string, html string")
        assert [r.target for r in urls.page_links(pages).collect()] == [u for _, u in cases if u]
    based = spark.createDataFrame([("http://a.example.net", '<base href="/q/"><link rel=canonical href=r>')],
                                  "url string, html string")
    assert urls.page_links(based).first().target == "http://a.example.net/q/r"


# ---- vectors ----

def test_nearest_vectors_have_high_recall(spark, monkeypatch):
    monkeypatch.setattr(ann, "VECTORS_IN_BLOCK", 150)
    data = np.random.default_rng(1).standard_normal((600, 24))
    data[50:90] = data[50]  # many equal distances
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(50, data[50].tolist()), (700, None), (701, [0.0] * 24),
                                                            (702, [float("nan")] * 24), (703, [1.0]), (704, [None] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = ann.nearest(table, table.where("vec_id % 50 == 0")).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 600, 50):
        distance = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(600), distance)) if i != query][:10]
        own = [r for r in found if r.query_id == query]
        assert [r.rank for r in own] == list(range(1, 11))
        assert all(abs(r.score - distance[r.vec_id]) < 1e-12 for r in own)
        hits += len(set(want) & {r.vec_id for r in own})
    assert hits >= 0.98 * 120
    assert ann.nearest(table.limit(0), table).count() == 0


# ---- packing ----

def test_packing_is_best_fit_decreasing():
    for seed in range(40):
        pick = random.Random(seed)
        lengths = [min(64, int(pick.expovariate(0.07)) + 1) for _ in range(pick.randrange(1, 400))]
        room, bins = [], 0
        for length in sorted(lengths, reverse=True):
            fits = [r for r in room if r >= length]
            if fits:
                room.remove(min(fits))
                room.append(min(fits) - length)
            else:
                bins += 1
                room.append(64 - length)
        plan = packing.plan_packing(Counter(lengths), 64)
        places = [(r.sequence + k, r.offset, r.length) for r in plan.itertuples() for k in range(r.pieces)]
        assert Counter(p[2] for p in places) == Counter(lengths)
        at = {}
        for sequence, offset, length in sorted(places):
            assert offset == at.get(sequence, 0)
            at[sequence] = offset + length
        assert max(at.values()) <= 64 and len(at) == bins


def test_packed_ids_equal_those_of_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ODD_TEXTS + ["It's... a test!! 3.5, é İx <|endoftext|>. 'Really?'", prose(8, 9000)]
    rows = packing.pack_documents(documents(spark, texts), capacity=512).collect()
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc_id)
        assert own == [(i, s, len(ids[s:s + 512]), zlib.crc32(np.array(ids[s:s + 512], "<u4").tobytes()))
                       for i, s in enumerate(range(0, len(ids), 512))]
    assert packing.pack_documents(documents(spark, texts).limit(0)).count() == 0


def test_a_stop_behind_any_letter_gives_the_ids_of_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pick, library = random.Random(4), Tokenizer.from_file(path)
    letters = ["İ", "I", "ı", "e", "É", "e\u0301", "ß", "ŉ", "ǰ", "9", "²", "½", "漢", "\u0307", "x", "VALİLİĞİ", "ﬁ"]
    stops = [*".,;:!?\"'()-", "..", "."]
    texts = [" ".join("".join(pick.choices(letters, k=pick.randrange(1, 4))) + pick.choice(stops) for _ in range(40))
             for _ in range(60)]
    codes = packing.WordCodes(path)
    for text in texts + ["BELEDİYESİ, VALİLİĞİ."]:
        assert np.frombuffer(codes.of(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_links_at_the_limit_are_kept_when_sketches_differ_by_chance(spark):
    texts = []
    for seed in (23051, 10150, 67780):  # their registers agree much less than their shingles
        pick = random.Random(seed)
        words = [str(pick.randrange(10**6)) for _ in range(44)]
        texts += [" ".join(words[3:]), " ".join(words[:-3])]
    rows = neardup.near_duplicates(documents(spark, texts), 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4}


def test_words_are_encoded_once_for_all_texts_and_tasks_of_a_process(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoded, encode = Tokenizer.from_file(path), [], packing.WordCodes._encode
    monkeypatch.setattr(packing.WordCodes, "_encode", lambda self, words: encoded.append(words) or encode(self, words))
    texts = ["Once encoded, TWICE used.", None, "twice used once <|ENDOFTEXT|> Élan", "It's DON'T x1"]
    batch = pa.record_batch({"doc_id": [4, 3, 2, 1], "text": texts})
    packing._word_codes.cache_clear()
    for _ in range(2):
        found = list(packing._encoded(batch, packing._word_codes(path)))
        assert [(i, np.frombuffer(ids, "<u4").tolist()) for i, ids in found] == [
            (i, library.encode(t or "", add_special_tokens=False).ids)
            for i, t in zip([4, 3, 2, 1], texts, strict=True)]
    assert len(encoded) == 1


def test_words_that_differ_in_capitals_or_stops_are_encoded_once(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoded, encode = Tokenizer.from_file(path), [], packing.WordCodes._encode
    monkeypatch.setattr(packing.WordCodes, "_encode", lambda self, words: encoded.extend(words) or encode(self, words))
    texts = ["Packing, PACKING. packing", None, "packing!\nPacking? packing:", ""]
    found = packing.WordCodes(path).of_all(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sorted(encoded) == ["", "!", ",", ".", ":", "?", "packing"]


def test_texts_encoded_apart_and_sliced_batches_keep_their_order(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    codes, texts = packing.WordCodes(path), [prose(n, 5 * n) if n % 4 else None for n in range(30)]
    monkeypatch.setattr(packing, "BYTES_AT_ONCE", 300)
    batch = pa.record_batch({"doc_id": list(range(30)), "text": texts})
    want = [(n, codes.of(text)) for n, text in enumerate(texts)]
    assert list(packing._encoded(batch, codes)) == want
    assert list(packing._encoded(batch.slice(7, 12), codes)) == want[7:19]
    assert list(packing._encoded(batch.slice(0, 0), codes)) == []


def test_texts_without_letters_have_no_language():
    made = langid._compressors({"de": b"der die das und", "en": b"the and of to"})
    assert {langid._classify(t, made)[0] for t in (None, "", "½ ²", "12 _ !", "Ⅷ")} == {"und"}
    assert langid._classify("the and ½", made)[0] != "und"
