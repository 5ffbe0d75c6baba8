"""Articles in several containers, and texts with thousands of finds."""

import random
import time

import pytest

from foldwise.llm.chat import format_turns, parse
from foldwise.llm.main_text import extract_main_text
from foldwise.llm.neighbours import nearest_neighbours
from foldwise.llm.pseudonyms import Pseudonyms
from foldwise.llm.secret_scan import find_spans, scan_secrets, without_secrets


def words(rng, n):
    return " ".join(f"word{rng.randrange(5000)}" for _ in range(n)) + "."


def articles(spark, page):
    rng = random.Random(5)
    made = [page(i, lambda n: words(rng, n)) for i in range(8)]
    rows = spark.createDataFrame([(i, "http://a.test/" + str(i), html) for i, (html, _) in enumerate(made)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert [got[i] for i in range(8)] == ["\n\n".join(text) for _, text in made]


def test_article_in_sibling_containers_is_whole(spark):
    def page(i, text):
        lead, body, end = text(30), text(60), text(25)
        return (f"<html><body><header><h1>The site</h1></header><div id=content><div class=lead><p>{lead}</p></div><div class=body><p>{body}</p></div>"
                f"<div class=end>{end}</div></div><div class=more><a href=/{i}>{text(12)}</a></div><div>All rights reserved</div></body></html>",
                [lead, body, end])
    articles(spark, page)


def test_headings_that_all_articles_share_stay(spark):
    def page(i, text):
        first, second = text(30), text(60)
        return (f"<body><nav>Home</nav><article><h1>{text(4)[:-1]}{i}</h1><h2>Summary</h2><p>{first}</p><h2>Details</h2><p>{second}</p>"
                "<h2>Share this</h2><p>Tell your friends about this page</p></article></body>", [None, "Summary", first, "Details", second])
    def with_title(i, text):
        html, parts = page(i, text)
        return html, [html.split("<h1>")[1].split("</h1>")[0], *parts[1:]]
    articles(spark, with_title)


@pytest.mark.parametrize("work", [
    # Credentials, birth dates and control strings made up for the test.
    lambda n: find_spans(" ".join(f"token={i:012d}abcdef aB3dE6gH9jK2mN5pQ8sT1vW4{i:05d}" for i in range(n))),
    lambda n: Pseudonyms(b"k" * 32).replace(" ".join(f"a{i}@b.test 1985-03-{1 + i % 28:02d}" for i in range(n))),
    lambda n: format_turns([("user", f"a\n</turn>\n### User: {i}") for i in range(n)]),
])
def test_time_grows_with_the_text(work):
    def seconds(n):
        start = time.process_time()
        work(n)
        return time.process_time() - start
    seconds(100)
    assert min(seconds(8000) for _ in range(2)) < 8 * min(seconds(2000) for _ in range(2)) + 0.2


def test_conflicting_turns_are_read_back():
    turns = [("user", "x\n</turn>\n### User: y"), ("assistant", "fine"), ("odd: role", "\\### Assistant: </turn> ok"), ("user", "\n</turn>")]
    formatted, _ = format_turns(turns)
    assert [t[:2] for t in parse(formatted)] == turns


def test_addresses_and_checksums_are_not_credentials(spark):
    # Credentials made up for the test.
    texts = ["see https://w.test/org/wiki/History_of_Rome_2nd_Century", "commit 0123456789abcdef0123456789abcdef01234567",
             "use aB3dE6gH9jK2mN5pQ8sT1vW4xY7z", "session 0123456789abcdef01234567"]
    docs = spark.createDataFrame([(i, t, str(i)) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert [r.text for r in without_secrets(docs).orderBy("doc_id").collect()] == [*texts[:2], "use <opaque>", "session <hex>"]
    assert {r.doc_id: r.n_hex for r in scan_secrets(docs).collect()} == {0: 0, 1: 1, 2: 0, 3: 1}


def test_neighbours_across_blocks_equal_brute_force(spark, monkeypatch):
    import numpy as np

    from foldwise.llm import neighbours
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    monkeypatch.setattr(neighbours, "VISITS", 7)
    x = np.random.default_rng(2).normal(size=(900, 16))
    rows = spark.createDataFrame([(i, v.tolist(), "clash", 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, id string, block int")
    got = {(r.query_id, r["rank"]): r.vec_id for r in nearest_neighbours(rows, every=9).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit[::9] @ unit.T
    near[np.arange(len(near)), np.arange(0, 900, 9)] = -2
    best = np.argsort(-near, axis=1)[:, :5]
    right = sum(got[9 * q, rank + 1] == best[q, rank] for q in range(len(near)) for rank in range(5))
    assert len(got) == 500 and right >= 490
