"""Phrases of two and three words that occur together more than their parts suggest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.common import bit_filter, passes, read_table
from foldwise.session import cut_lineage

#: Marks the ends of pieces; no UTF-8 text holds this byte.
END = b"\xff"
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)
#: Word codes that a task holds before it counts them, and words it remembers.
HELD, KNOWN = 1_000_000, 500_000


class _Codes(dict):
    """64-bit codes of a language's words; the end of a piece is 0."""

    def __init__(self, lang: str, seed: int):
        self.seed = xxhash.xxh3_64_intdigest(lang.encode(), seed)
        self[END] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxhash.xxh3_64_intdigest(word, self.seed) or 1
        return code


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a ^ (b >> np.uint64(7))


def _open(parts: list[np.ndarray], filters: list[np.ndarray]) -> np.ndarray:
    """Which pairs hold only frequent words, or which triples may matter (see :func:`top_phrases`)."""
    if len(parts) == 2:
        return passes(filters[0], parts[0]) & passes(filters[0], parts[1])
    first, second = _pair(*parts[:2]), _pair(*parts[1:])
    head, tail, best = filters
    return (passes(head, first) & passes(tail, second)) | passes(best, first) | passes(best, second)


def _grams(codes: np.ndarray, size: int, filters: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Different runs of ``size`` words inside pieces, and how often each occurs."""
    codes = np.concatenate([codes, np.zeros(size, np.uint64)])  # the end of the last piece
    parts = [codes[i : len(codes) - size + i] for i in range(size)]
    inside = np.logical_and.reduce([p != 0 for p in parts])
    parts = [p[inside] for p in parts]
    if filters:
        open_ = _open(parts, filters)
        parts = [p[open_] for p in parts]
    mixed = parts[0].copy()
    for p in parts[1:]:
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + p
    order = np.argsort(mixed)
    parts = [p[order] for p in parts]
    new = np.ones(len(mixed), bool)
    new[1:] = np.logical_or.reduce([p[1:] != p[:-1] for p in parts])
    starts = np.flatnonzero(new)
    return [p[starts] for p in parts], np.diff(starts, append=len(mixed))


def _count(docs: DataFrame, size: int, seed: int, filters: list[np.ndarray] = ()) -> DataFrame:
    """How often each run of ``size`` words occurs, as codes ``w1, w2, ..``; single words with spelling and language."""
    names = [f"w{i + 1}" for i in range(size)]
    also = ["lang", "word"] if size == 1 else []
    sent = docs.sparkSession.sparkContext.broadcast(list(filters))

    def rows(lang: str, codes: _Codes, held: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        parts, n = _grams(np.concatenate(held), size, sent.value)
        if len(n):
            out = pd.DataFrame({**{c: p.view(np.int64) for c, p in zip(names, parts, strict=True)}, "n": n})
            if also:
                spelled = dict(zip(codes.values(), codes.keys()))
                out["lang"], out["word"] = lang, [spelled[c].decode() for c in parts[0].tolist()]
            yield out

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, _Codes] = {}
        held: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang", sort=False)["text"]:
                codes, parts, at = known.setdefault(lang, _Codes(lang, seed)), held.setdefault(lang, []), 0
                sizes = np.cumsum(texts.str.len().to_numpy(np.int64)) // 1_000_000
                for stop in [*np.flatnonzero(np.diff(sizes)) + 1, len(texts)]:  # about a million characters at once
                    text = (b" " + END + b" ").join([x.encode() for x in texts.iloc[at:stop]]).lower().translate(_ENDS)
                    words, at = text.replace(END, b" " + END + b" ").split() + [END], stop
                    parts.append(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)))
                    if sum(map(len, parts)) > HELD or len(codes) > KNOWN:
                        yield from rows(lang, codes, parts)
                        parts.clear()
                        if len(codes) > KNOWN:
                            codes = known[lang] = _Codes(lang, seed)
        for lang, parts in held.items():
            if parts:
                yield from rows(lang, known[lang], parts)

    counted = docs.mapInPandas(work, ", ".join([*(f"{c} long" for c in names), "n long", *(f"{c} string" for c in also)]))
    return counted.groupBy(*names, *also).agg(F.sum("n").alias("n"))


def _whole(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(18,0)")


def _score(l: str, r: str) -> Column:
    """``floor(1000000 a a / (l r))`` without rounding."""
    return F.expr(f"CAST((CAST(1000000 AS DECIMAL(7,0)) * (CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0))))"
                  f" DIV (CAST({l} AS DECIMAL(18,0)) * CAST({r} AS DECIMAL(18,0))) AS BIGINT)")


def top_phrases(docs: DataFrame, top: int = 2000, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how strongly their parts attract each other.

    Letters A-Z count as a-z.  Texts are cut into pieces at ``. , ; : ! ?`` and line ends,
    pieces into words at blanks and tabs.  A phrase has two or three words and occurs
    ``a >= least`` times in pieces, overlaps included.  Cut into a first part found ``l``
    times and a rest found ``r`` times it scores ``floor(1000000 a a / (l r))``; its weakest
    cut counts, the first on ties.  A phrase is dropped where a longer one that holds it occurs
    at least half as often.  Returns ``lang, rank, phrase, a, l, r, n, score`` with ``n`` the
    words of the language; ties go by ``a`` descending, then by the phrase's bytes.

    The search is best first.  Words are counted, then pairs of frequent words.  What a pair's
    count allows an extension to score (at most the pair's share of its outer word) bounds every
    phrase that grows from it, so the last pass counts only triples that may still reach a
    language's threshold or may drop a pair above it.  If fewer than ``top`` phrases survive
    above the threshold, it is lowered and the pass repeated.  Filters of fixed size carry the
    open pairs to the tasks; a false hit there only counts a triple too many.

    Null texts are empty, a null language is ``und``, repeated rows count each time, an empty
    table gives no phrases; other columns are not used.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text <> ''")
    seed = 0
    while True:
        words = cut_lineage(_count(rows, 1, seed).withColumnRenamed("w1", "w"))
        if words.groupBy("w").count().where("count > 1").isEmpty():
            break
        seed += 1  # two words have one code: count again with other codes
    frequent = words.where(F.col("n") >= least)

    def known(name: str, word: str) -> DataFrame:
        return frequent.select(F.col("w").alias(word), F.col("n").alias(name))

    pairs = _count(rows, 2, seed, [bit_filter(frequent, F.col("w"))]).where(F.col("n") >= least).withColumnRenamed("n", "a")
    pairs = cut_lineage(pairs.join(frequent.select("lang", F.col("w").alias("w1"), F.col("n").alias("l")), "w1")
                        .join(known("r", "w2"), "w2").withColumn("score", _score("l", "r")))
    place = 2 * top
    while True:
        # A language has at most 1,000,001 different scores, however many pairs.
        ranked = pairs.groupBy("lang", "score").count().selectExpr(
            "lang", "score", "sum(count) OVER (PARTITION BY lang ORDER BY score DESC) AS at")
        limits = cut_lineage(ranked.groupBy("lang").agg(
            F.coalesce(F.max(F.when(F.col("at") >= place, F.col("score"))), F.lit(0)).alias("limit")))
        share = F.lit(1_000_000).cast("decimal(7,0)") * _whole("a")
        open_pairs = pairs.join(limits, "lang").select(
            "*", (share >= _whole("limit") * _whole("l")).alias("head"), (share >= _whole("limit") * _whole("r")).alias("tail"),
            (F.col("score") >= F.col("limit")).alias("best"))
        key = F.col("w1").bitwiseXOR(F.shiftrightunsigned("w2", 7))
        filters = [bit_filter(open_pairs.where(c), key) for c in ("head", "tail", "best")]
        triples = _count(rows, 3, seed, filters).where(F.col("n") >= least).withColumnRenamed("n", "a")
        triples = cut_lineage(
            triples.join(pairs.select("lang", "w1", "w2", F.col("l").alias("l1"), F.col("a").alias("l2")), ["w1", "w2"])
            .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("r1"), F.col("r").alias("r2")), ["w2", "w3"])
            .withColumn("s1", _score("l1", "r1")).withColumn("s2", _score("l2", "r2")))
        holds = triples.select("w1", "w2", F.col("a").alias("longer")).union(triples.select("w2", "w3", "a"))
        holds = holds.groupBy("w1", "w2").agg(F.max("longer").alias("longer"))
        alone = (open_pairs.where("best").join(holds, ["w1", "w2"], "left").where("longer IS NULL OR 2 * longer < a")
                 .select("lang", "w1", "w2", F.lit(0).cast("long").alias("w3"), "a", "l", "r", "score"))
        first = F.col("s1") <= F.col("s2")
        grown = triples.select("lang", "w1", "w2", "w3", "a", F.when(first, F.col("l1")).otherwise(F.col("l2")).alias("l"),
                               F.when(first, F.col("r1")).otherwise(F.col("r2")).alias("r"), F.least("s1", "s2").alias("score"))
        found = cut_lineage(alone.union(grown.join(limits, "lang").where(F.col("score") >= F.col("limit")).drop("limit")))
        open_langs = limits.where("limit > 0").join(found.groupBy("lang").count(), "lang", "left").where(
            F.coalesce("count", F.lit(0)) < top)
        if open_langs.isEmpty():
            break
        place *= 4

    spelled = lambda w, name: frequent.select(F.col("w").alias(w), F.col("word").alias(name))
    out = (found.join(spelled("w1", "x"), "w1").join(spelled("w2", "y"), "w2").join(spelled("w3", "z"), "w3", "left")
          .withColumn("phrase", F.concat_ws(" ", "x", "y", "z")))
    best = out.selectExpr("lang", "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank",
                          "phrase", "a", "l", "r", "score").where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in ``documents``."""
    return top_phrases(read_table(spark, data_dir, "documents"))
