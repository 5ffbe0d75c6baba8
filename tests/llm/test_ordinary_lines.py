"""Lines that recur in good texts stay; a notice that a host puts under its pages goes."""

import random

from foldwise.llm.quality import judge_documents, without_boilerplate

CODE = ["import os", "def f(x):", "}", "return 0", "for (int i = 0; i < n; i++) {", "if __name__ == '__main__':"]
NOTICE = "Please subscribe to our weekly letter for more stories."


def test_code_stays_and_notices_go(spark):
    rng = random.Random(6)

    def source(first, n):
        own = lambda: "\n".join(" ".join("".join(rng.choices("etaoinsrh", k=7)) for _ in range(12)) for _ in range(8))
        return [(first + i, "\n".join([*CODE, own(), NOTICE]), "a") for i in range(n)]

    rows = source(0, 12)
    twice = rows + [(100 + i, text.replace(NOTICE, ""), "a") for i, text, _ in source(100, 12)]
    for some in (rows, twice):
        judged = judge_documents(spark.createDataFrame(some, "doc_id long, text string, source string"))
        got = {r.doc_id: r for r in without_boilerplate(judged).collect()}
        assert all(got[i].kept and got[i].text == text.replace("\n" + NOTICE, "") for i, text, _ in rows)
