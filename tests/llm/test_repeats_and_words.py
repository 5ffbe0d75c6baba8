"""Phrases, repeated passages and spelling variants against brute force on small made-up texts."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.passages import without_repeats
from foldwise.llm.phrases import top_phrases
from foldwise.llm.spellings import letter_runs, near_pairs, spelling_variants
from foldwise.llm.suffixes import repeated_strings, sort_suffixes

#: Columns that clash with names the operators use.
SCHEMA = "doc_id long, text string, lang string, t1 string, spans string, kept string, n long, w1 string, word string, score string"


def table(spark, texts, langs=None):
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame([(i, t, g, "a", "b", "c", 7, "d", "e", "f") for i, (t, g) in enumerate(zip(texts, langs, strict=True))], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    assert sort_suffixes(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@settings(deadline=None)
@given(st.lists(st.text("ab .é", max_size=50), min_size=1, max_size=6), st.integers(2, 12))
def test_repeated_strings_equal_counts(texts, size):
    texts = [t.encode() for t in texts]
    count = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    for text, spans in zip(texts, repeated_strings(texts, [1] * len(texts), size), strict=True):
        starts = {i for lo, hi in spans for i in range(lo, hi)}
        assert starts == {i for i in range(len(text) - size + 1) if count[text[i : i + size]] > 1}


def kept_bytes(texts, size):
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = {k for i in range(len(t) - size + 1) if count[t[i : i + size]] > 1 for k in range(i, i + size)}
        out.append(bytes(b for k, b in enumerate(t) if k not in gone))
    return out


@pytest.mark.parametrize("crowd", [2000, 1])
def test_repeats_go_byte_for_byte(spark, crowd):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("etaoinsé") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    shared = prose(40)
    texts = [prose(80) + shared + prose(n) for n in (5, 50, 90)]
    texts += [texts[1], texts[2].replace("e", "E", 3), None, "", "short", "ab" * 300, "日本語" * 90, prose(400), shared[:199], shared[:199]]
    got = {r.doc_id: r for r in without_repeats(table(spark, texts), crowd=crowd).collect()}
    assert [bytes(got[i].kept_) for i in range(len(texts))] == kept_bytes(texts, 200)
    assert all(sum(s.hi - s.lo for s in got[i].removed) == len((t or "").encode()) - len(got[i].kept_) for i, t in enumerate(texts))
    assert got[0].spans == "b" and got[0].kept == "c"


def test_repeats_of_an_empty_table(spark):
    assert without_repeats(table(spark, [])).count() == 0


def all_phrases(rows, top, least):
    counts = {}
    for lang, text in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            count.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        n = sum(v for k, v in c.items() if len(k) == 1)
        found = {k: v for k, v in c.items() if len(k) > 1 and v >= least}
        gone = {s for k, v in found.items() if len(k) == 3 for s in (k[:2], k[1:]) if 2 * v >= c[s]}
        ranked = []
        for k, a in found.items():
            if k not in gone:
                score, at = min((10**6 * a * a // (c[k[:i]] * c[k[i:]]), i) for i in range(1, len(k)))
                ranked.append((-score, -a, " ".join(k).encode(), c[k[:at]], c[k[at:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 40, 5000])
def test_phrases_equal_a_full_count(spark, top):
    rng = random.Random(top)
    words = ["New", "york", "the", "a", "é", "of", "x y", *"bcdefgh"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "", "", ",", ".\n", "\t"]) for _ in range(60)) for _ in range(60)]
    texts += ["new york city hall", None, "", " ", "..."] * 4
    langs = [rng.choice(["en", "en", "fr", None]) for _ in texts]
    got = sorted(tuple(r) for r in top_phrases(table(spark, texts, langs), top, 4).collect())
    assert got == all_phrases(zip(langs, texts, strict=True), top, 4)


def test_phrases_of_an_empty_table(spark):
    assert top_phrases(table(spark, [])).count() == 0


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


@given(st.sets(st.text("abé", min_size=1, max_size=7), max_size=30))
def test_near_pairs_equal_all_pairs(words):
    words = sorted(words)
    assert sorted(near_pairs(words)) == [(i, k) for i in range(len(words)) for k in range(i + 1, len(words)) if one_edit(words[i], words[k])]


def test_variants_equal_all_pairs(spark):
    rng = random.Random(8)
    count = Counter({"".join(rng.choice("ab") for _ in range(rng.randrange(6, 10))): rng.choice([1, 2, 3, 20, 40, 500]) for _ in range(250)})
    count |= {"x" * 30: 2, "x" * 31: 25, "é" * 8: 1}
    words = [w for w, n in count.items() for _ in range(n)] + [None, "", "short"]
    got = {r.word: r for r in spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()}
    known = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in known if one_edit(v, w)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= 10 * known[w] else None
    assert set(got) == set(known)
    for w, row in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (form[w], root, known[w], len(near[w]), known.get(form[w]))


def test_letter_runs(spark):
    docs = table(spark, ["Straßen-Übergang x1abcdefg2 ABCDEFG", None, ""])
    assert [r.run for r in letter_runs(docs).collect()] == ["straßen", "Übergang", "abcdefg", "abcdefg"]
