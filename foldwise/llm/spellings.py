"""Spelling variants: rare words one edit away from a far more frequent one."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import whole_groups
from foldwise.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NEAR = "word string, near string, near_n long"


def letter_runs(docs: DataFrame, least: int = 7, text_col: str = "text") -> DataFrame:
    """One row per run of at least ``least`` letters of every text, as column ``run``.

    Letters are A-Z, a-z and U+00C0 to U+00FF; A-Z become a-z.  All columns of ``docs`` but
    the text stay, so they must not hold one named ``run``.  Null and empty texts have none.
    """
    runs = F.filter(F.split(text_col, "[^A-Za-zÀ-ÿ]+"), lambda run: F.length(run) >= least)
    kept = [c for c in docs.columns if c.lower() != text_col.lower()]
    return docs.select(*kept, F.explode(runs).alias("run")).withColumn("run", F.translate("run", UPPER, LOWER))


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of all pairs that are exactly one edit apart in a sorted list of different words.

    Each word is compared with those after it.  Rows of the edit matrix, cut to the three
    cells next to the diagonal, are kept per letter of the listed word, so a word reuses the
    rows of the prefix it shares with the one before.  Where a prefix is already more than one
    edit away, all words that begin with it are passed over.
    """
    shared = [0]
    for a, b in zip(words, words[1:]):
        n = 0
        for x, y in zip(a, b):
            if x != y:
                break
            n += 1
        shared.append(n)
    for i, query in enumerate(words):
        size, query = len(query), query + "\0\0"
        rows = [(2, 0, 1)]
        dead = None  # letters of the shortest prefix that is too far away
        for k in range(i + 1, len(words)):
            if dead is not None and shared[k] >= dead:
                continue
            word, same = words[k], shared[k]
            dead = None
            del rows[same + 1 :]
            for d in range(len(rows), len(word) + 1):
                letter, (x, y, z) = word[d - 1], rows[-1]
                if d > size + 1:
                    dead = d
                    break
                x = min(x + (query[d - 2] != letter), y + 1)
                y = min(y + (query[d - 1] != letter), z + 1, x + 1)
                z = min(z + (query[d] != letter), y + 1)
                if x > 1 and y > 1 and z > 1:
                    dead = d
                    break
                rows.append((x, y, z))
            else:
                off = size - len(word)
                if -1 <= off <= 1 and rows[-1][off + 1] == 1:
                    yield i, k


def _part(a: str, b: str, parts: int) -> int:
    """The part of the longer word in which two words first differ."""
    longer, at = max(len(a), len(b)), 0
    for x, y in zip(a, b):
        if x != y:
            break
        at += 1
    return next(j for j in range(parts) if at < (j + 1) * longer // parts)


def _scan(group: pd.DataFrame) -> pd.DataFrame | None:
    key = group["key"]
    group = group[key.duplicated(keep=False)]
    if group.empty:
        return None
    out = []
    words, counts, parts = group["word"].tolist(), group["n"].tolist(), group["parts"].tolist()
    longer, places, keys = group["longer"].tolist(), group["part"].tolist(), group["key"].tolist()
    start = 0
    for end in range(1, len(keys) + 1):
        if end < len(keys) and keys[end] == keys[start]:
            continue
        for i, k in near_pairs(words[start:end]):
            i, k = start + i, start + k
            # A pair may share several groups; it counts in that of its longer word and the part that differs.
            if (longer[i] == longer[k] == max(len(words[i]), len(words[k])) and places[i] == places[k]
                    and _part(words[i], words[k], parts[i]) == places[i]):
                out += [(words[i], words[k], counts[k]), (words[k], words[i], counts[i])]
        start = end
    return pd.DataFrame(out, columns=["word", "near", "near_n"]) if out else None


def spelling_variants(words: DataFrame, least_length: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Lead rare spellings to the frequent word one edit away.

    ``words`` holds one row per occurrence in column ``word``.  Words of at least
    ``least_length`` letters and ``least`` occurrences take part.  Two are near if one inserted,
    deleted or replaced letter (code point) turns one into the other.  A word's ``form`` is its
    most frequent near word (ties: the first in code-point order) if that is at least ``ratio``
    times as frequent, else null; ``root`` follows forms to the last.  Returns ``word, form,
    root, n, n_near, form_n``.

    One edit leaves all parts of a word but one as they are, so words meet in groups that share
    everything but one part.  Parts have up to three letters in words of up to 24, which bounds
    a group however frequent its words are.  Each group is scanned as a sorted list
    (:func:`near_pairs`).

    Null words are left out, an empty table gives an empty result, other columns are not used.
    """
    known = cut_lineage(words.select("word").where(F.length("word") >= least_length).groupBy("word")
                        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    size = F.col("longer")
    cells = known.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
    cells = cells.withColumn("parts", F.greatest(F.lit(3), F.least(F.lit(8), F.ceil(size / 3))).cast("int"))
    cells = cells.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    head = F.expr("left(word, CAST(part * longer DIV parts AS INT))")
    tail = F.expr("right(word, CAST(longer - (part + 1) * longer DIV parts AS INT))")
    cells = cells.select(F.xxhash64("longer", "part", head, F.lit("|"), tail).alias("key"), "longer", "part", "parts", "word", "n")
    near = cells.repartition("key").sortWithinPartitions("key", "word").mapInPandas(whole_groups("key", _scan), NEAR)
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = cut_lineage(known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n")))
    clear = F.col("form_n") >= ratio * F.col("n")
    found = found.withColumns({c: F.when(clear, F.col(c)) for c in ("form", "form_n")})
    roots = cut_lineage(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:  # each turn doubles the steps that a root has followed
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = cut_lineage(roots.join(further, "root", "left"))
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
