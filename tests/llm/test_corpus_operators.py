"""Corpus operators against brute force, exact round trips and small tables with odd rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from foldwise.llm.chat import format_conversations, format_turns, parse, read_back
from foldwise.llm.licences import TAGS, scan_licences
from foldwise.llm.main_text import extract_main_text
from foldwise.llm.mixing import by_turns, mix_sources
from foldwise.llm.near_duplicates import near_duplicate_groups
from foldwise.llm.neighbours import nearest_neighbours, unit
from foldwise.llm.packing import WordTokens, pack_documents
from foldwise.llm.pseudonyms import Permutation, Pseudonyms, pseudonymize
from foldwise.llm.quality import judge_documents
from foldwise.llm.secret_scan import without_secrets

#: Columns that clash with what operators add.
SCHEMA = "doc_id long, text string, source string, id long, kept string, n_words string, component_id string, key string"


def table(spark, texts, sources=None):
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, 7, "x", None, "y", "z") for i, (t, s) in enumerate(zip(texts, sources, strict=True))], SCHEMA)


def prose(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def odd_texts():
    rng = random.Random(3)
    base = [prose(rng, n) for n in (60, 80, 120, 5000)]
    near = [b.replace(b.split()[5], "other", 1) for b in base]
    return [None, "", " \n\t", "one two", "One  two", *base, *near, base[0], prose(rng, 90) + " " + "same three words " * 40]


def test_near_duplicates_equal_brute_force(spark):
    texts = odd_texts()
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: r for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_packing_keeps_every_token_once(spark):
    texts = odd_texts()
    rows = pack_documents(table(spark, texts), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).toPandas()
    for _, doc in rows.sort_values("start").groupby("doc_id"):
        assert doc["start"].tolist() == [0, *doc["length"].cumsum()[:-1]] and doc["length"].sum() == doc["doc_tokens"].iloc[0]
    for _, packed in rows.sort_values("offset").groupby("sequence_id"):
        assert packed["offset"].tolist() == [0, *packed["length"].cumsum()[:-1]] and packed["length"].sum() <= 2048
    assert set(rows["doc_id"]) == set(range(len(texts)))
    assert rows.loc[rows["doc_id"] == 0, "ids_crc32"].item() == zlib.crc32((1).to_bytes(4, "little"))


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(1, 200)) for _ in range(300)] + [None, ""]
    sources = [rng.choice("aaab") for _ in range(300)] + [None, None]
    rows = mix_sources(table(spark, texts, sources), by_turns, 1.5).toPandas()
    assert (rows["taken"] <= 2 * rows["size"]).all() and len(rows) == 302
    for _, own in rows[rows["size"] > 0].groupby("source"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 0.02 * own["target"].iloc[0]


def test_quality_measures_equal_plain_python(spark):
    texts = [*odd_texts(), "a#b\nline x\nline x\n\n\n| <z>"]
    got = {r.doc_id: r for r in judge_documents(table(spark, texts)).where("doc_id >= 0").collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else {
            w for w, n in zip(*np.unique(windows, axis=0, return_counts=True), strict=True) if n > 1}
        repeated = len({k + d for k, w in enumerate(windows) if w in seen for d in range(3)})
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), sum((t or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated)


def test_near_copies_are_no_boilerplate(spark):
    rng = random.Random(11)
    lines = [prose(rng, 12) for _ in range(20)]
    texts = []
    for i in range(1000):
        at = rng.randrange(20)
        texts.append("\n".join([*lines[:at], f"{lines[at]} changed{i}", *lines[at + 1 :]]))
    kept = corpus_pipeline.quality_rules(spark, table(spark, texts), "")
    left = corpus_pipeline.near_duplicates(spark, kept, "").collect()
    assert len(left) == 1 and left[0].text == texts[left[0].doc_id]


def test_repeated_lines_count_alike_in_large_hosts(spark):
    rng = random.Random(12)
    footer, rare = "Read our other stories", "Printed on Monday"
    texts = [f"{prose(rng, 60)}\n{footer if i < 12 else rare if i < 21 else ''}" for i in range(400)]
    got = {r.doc_id: r.n_removed_words for r in judge_documents(table(spark, texts)).collect()}
    assert [got[i] for i in range(400)] == [4] * 12 + [0] * 388


def test_only_owner_specific_secrets_go(spark):
    # Both credentials are made up for the test; many sources share the first.
    shared, own = "password = examplePassw0rd1", "token = q8Zr71LmVx02"
    texts = [f"see {shared} here" for _ in range(8)] + [f"é {own}.", None, ""]
    rows = without_secrets(table(spark, texts, [*"abcdefgh", "a", "a", None])).orderBy("doc_id").collect()
    assert [r.text for r in rows[:8]] == texts[:8] and "q8Zr71LmVx02" not in rows[8].text and rows[8].text.startswith("é ")
    assert rows[9].text is None and rows[10].text == ""


def test_pseudonyms_keep_format_and_turn_back(spark):
    # All of this is made up: well-known test numbers and reserved names.
    text = ("Card 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112; thin.27@mail.example.com, +1 (521) 555-6210, "
            "203.0.113.9, DE89 3704 0044 0532 0130 00, 2020-02-29, 31/12/1999, 12/31/1999.")
    names = Pseudonyms(b"k" * 32)
    new, kinds = names.replace(text)
    assert len(kinds) == 9 and re.sub(r"\w", "", new) == re.sub(r"\w", "", text) and "4111111111111112" in new
    grouped, plain = re.search(r"Card ([\d ]+) or (\d+)", new).groups()
    assert grouped.replace(" ", "") == plain and names.replace(new, back=True)[0] == text
    one = Permutation(b"k", "n", 997)
    assert sorted(map(one, range(997))) == list(range(997)) and all(one(one(i), back=True) == i for i in range(997))
    rows = pseudonymize(table(spark, [text, None, "", "no number"]), b"k" * 32).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [new, None, "", "no number"]


def test_dates_with_one_digit_turn_back():
    names = Pseudonyms(b"k" * 32)
    for year in range(1950, 1990):
        # Made-up dates in every written form.
        text = " and ".join(f"{d}{year}" for d in ["3/14/", "5.1.", "12/4/", "25.3.", "3/05/", "03.5.", "03/14/", "31.12."])
        new, kinds = names.replace(text)
        assert len(kinds) == 8 and new != text and names.replace(new, back=True)[0] == text


def test_licences_are_told_from_similar_talk(spark):
    texts = ["A.\nReleased under the MIT License.\nB", "RELEASED!! UNDER!! THE!! MIT!! LICENSE.!!", "My driving license expired", None, "",
             "Distributed under the GNU Lesser General Public License", "Licensed under CC BY-NC 4.0."] + odd_texts()
    rows = scan_licences(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == ["MIT", "MIT", "", "", "", "LGPL", "CC-BY-NC"] + [""] * len(odd_texts())


def test_licence_tags_name_their_family(spark):
    tags = {t: f for f in TAGS for t in TAGS[f]}
    rows = scan_licences(table(spark, [f"// SPDX-License-Identifier: {t}\nint x;" for t in tags] + ["SPDX-License-Identifier: Zlib"])).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == [*tags.values(), ""]


def test_wrapped_notices_are_read_whole(spark):
    notices = {
        "BSD": " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
               "copyright notice and this permission notice appear in all copies.",
        "LGPL": "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General Public\n"
                "# License as published by the Free Software Foundation; either\n# version 2.1 of the License, or (at your option) any later version."}
    rows = scan_licences(table(spark, list(notices.values()))).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == list(notices)


pieces = st.lists(st.sampled_from(["\\", "\n", "</turn>", "### User: ", "### ", ": ", "a", "é"]), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "User", ""]), pieces), pieces), max_size=5))
def test_formatted_turns_read_back(turns):
    assert [t[:2] for t in parse(format_turns(turns)[0])] == turns


def test_conversations_with_odd_rows(spark):
    # Made-up turns, one of which holds the template's own marks.
    rows = [(1, 1, "assistant", "b\n</turn>\n"), (1, 0, "user", None), (2, None, None, "x"), (1, 2, "assistant", "c")]
    got = {r.conv_id: r for r in read_back(format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (3, len("b\n</turn>\nc"), 1, 0)


def test_main_text_leaves_out_what_pages_share(spark):
    rng = random.Random(5)
    bodies = [[prose(rng, 30), prose(rng, 40)] for _ in range(8)]
    page = ("<html><body><div class='menu'>Home</div><div id=c><h1>T&eacute; {0}</h1><div><p>{1}<br>x&nbsp;y<p>{2}</div><div>Follow us</div></div>"
            "<div class=comments>bad</div><footer>f</footer><script>'<p>'</script>")
    rows = [(i, f"http://Host/{i}", page.format(i, *b)) for i, b in enumerate(bodies)] + [(90, None, None), (91, "http://alone/", "<p>a <b>b</b>c")]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i].text for i in range(8)] == [f"Té {i}\n\n{a} x y\n\n{b}" for i, (a, b) in enumerate(bodies)]
    assert (got[90].text, got[90].n_chars, got[91].text) == ("", 0, "a bc")


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    v = rng.standard_normal((600, 16))
    v[100:130] = v[50]  # equal vectors: the smaller ids win
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(650, None), (700, [0.0] * 16), (750, [float("nan")] * 16), (800, [None] * 16)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert sorted(got["query_id"].unique()) == list(range(0, 600, 50))
    assert got[got["query_id"] == 50].sort_values("rank")["vec_id"].tolist() == [100, 101, 102, 103, 104]
    near, hit = unit(v), 0
    for i in range(0, 600, 50):
        s = near @ near[i]
        s[i] = -2
        hit += len(set(np.lexsort((np.arange(600), -s.round(12)))[:5]) & set(got[got["query_id"] == i]["vec_id"]))
    assert hit >= 0.9 * 60


@pytest.mark.parametrize("work", [
    lambda d: near_duplicate_groups(d), lambda d: mix_sources(d, by_turns, 1.5), judge_documents, without_secrets, scan_licences,
    lambda d: pseudonymize(d, b"k"), lambda d: pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda d: nearest_neighbours(d.selectExpr("doc_id AS vec_id", "array(1d) AS embedding")),
    lambda d: extract_main_text(d.selectExpr("doc_id AS page_id", "text AS url", "text AS html")),
    lambda d: format_conversations(d.selectExpr("doc_id AS conv_id", "id AS turn", "kept AS role", "text"))])
def test_empty_tables(spark, work):
    assert work(table(spark, ["x"]).where("doc_id < 0")).count() == 0


def test_pipeline_over_odd_tables(spark, odd):
    rows = corpus_pipeline.run(spark, odd)
    assert rows.count() > 0 and rows.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(504)]
    other = [f"x{i}" if i % 50 == 25 else w for i, w in enumerate(words)]  # shares 450 of 550 shingles
    assert corpus_pipeline.near_duplicates(spark, table(spark, [" ".join(words), " ".join(other)]), "").count() == 1


def test_word_tokens_equal_those_of_the_whole_text():
    # made-up texts: special tokens in several cases, letters whose lower case is unusual
    texts = ["Foo <|EndOfText|> Bar foo", "a<|endoftext|>B C", "", "ΑΣ ΑΣ. İstanbul", "É İx 'S IT'S don'T", "Foo foo FOO, foo."]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for tokens in (WordTokens(tokenizer), WordTokens(tokenizer, limit=2)):
        for _ in range(2):
            for text, ids in zip(texts, tokens(texts), strict=True):
                assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
