"""Removing passages that occur more than once in a corpus, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from foldwise.llm.common import bit_filter, fresh, passes, read_table, whole_groups
from foldwise.llm.suffixes import repeated_strings
from foldwise.session import cut_lineage

STRETCH = "t1 long, t2 long, anchor long, stretch long, start long, starts long"
FETCHED = "anchor long, stretch long, n long, crowd long, body binary"
FOUND = "anchor long, stretch long, lo long, hi long"


def _hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each place, put together from halves."""
    table = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    level, at, out = table[raw], 1, None
    used = 0
    while True:
        if size & at:
            n = len(raw) - used - at + 1
            out = level[:n] if out is None else out[:n] * np.uint64(0xD6E8FEB86659FD93) + level[used : used + n]
            used += at
        if used == size:
            return out ^ (out >> np.uint64(31))
        level = (level[:-at] ^ (level[:-at] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + level[at:]
        at *= 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each place."""
    at = 1
    while at * 2 <= width:
        values = np.minimum(values[:-at], values[at:])
        at *= 2
    rest = width - at
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _stretches(texts: list[bytes], size: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Cut the start positions of all texts into stretches with one anchor.

    The anchor of a string is the least hash of the ``anchor``-byte strings in it, so equal
    strings have equal anchors.  Returns the text, the anchor, the first start and the number
    of starts of each stretch.
    """
    raw = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(lengths) - lengths
    hashes = _hashes(raw, anchor)
    least = _least(hashes, size - anchor + 1)
    owner = np.repeat(np.arange(len(texts)), lengths)[: len(least)]
    inside = np.arange(len(least)) + size <= (begin + lengths)[owner]
    new = np.ones(len(least), bool)
    # The anchor also changes where its first place drops out, so a stretch holds no string twice.
    new[1:] = (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new & inside)
    counts = np.add.reduceat(inside.astype(np.int64), np.flatnonzero(new))[inside[np.flatnonzero(new)]]
    return owner[first], least[first].view(np.int64), first - begin[owner[first]], counts


def _cut(size: int, anchor: int, repeated=None):
    """Stretches of all texts whose anchor passes the filter; without one, anchors and their number."""
    def rows(held: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        owner, key, start, counts = _stretches([h[2] for h in held], size, anchor)
        if repeated is None:
            key, n = np.unique(key, return_counts=True)
            return pd.DataFrame({"anchor": key, "n": n})
        open_ = passes(repeated.value, key.view(np.uint64))
        owner, key, start, counts = owner[open_], key[open_], start[open_], counts[open_]
        digest = xxhash.xxh3_64_intdigest
        hashed = [digest(held[o][2][s : s + c - 1 + size]) for o, s, c in zip(owner.tolist(), start.tolist(), counts.tolist())]
        ids = np.array([h[:2] for h in held], np.int64)[owner]
        return pd.DataFrame({"t1": ids[:, 0], "t2": ids[:, 1], "anchor": key,
                             "stretch": np.array(hashed, np.uint64).view(np.int64), "start": start, "starts": counts})

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple[int, int], int] = {}
        held, room = [], 1 << 20
        for batch in batches:
            for t1, t2, text in zip(batch["t1"].tolist(), batch["t2"].tolist(), batch["text"]):
                # A third copy in a task adds nothing: two already make all of it repeated.
                if (times := seen.get((t1, t2), 0)) < 2:
                    seen[t1, t2] = times + 1
                    held.append((t1, t2, text.encode()))
                    room -= len(text)
                    if room < 0:
                        yield rows(held)
                        held, room = [], 1 << 20
        if held:
            yield rows(held)
    return work


def _once(wanted):
    """Each different text of a task once, if it passes the filter."""
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            batch = batch[passes(wanted.value, batch["t1"].to_numpy(np.int64).view(np.uint64))].drop_duplicates(["t1", "t2"])
            keys = list(zip(batch["t1"], batch["t2"]))
            yield batch[np.array([k not in seen for k in keys], bool)]
            seen.update(keys)
    return work


def _fetch(size: int):
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, parts in zip(batch["text"], batch["parts"], strict=True):
                text = text.encode()
                out += [(p["anchor"], p["stretch"], p["n"], p["crowd"], text[p["start"] : p["start"] + p["starts"] - 1 + size]) for p in parts]
                if len(out) > 20_000:
                    yield pd.DataFrame(out, columns=["anchor", "stretch", "n", "crowd", "body"])
                    out = []
            if out:
                yield pd.DataFrame(out, columns=["anchor", "stretch", "n", "crowd", "body"])
    return work


def _sorted_groups(size: int):
    def work(group: pd.DataFrame) -> pd.DataFrame | None:
        group = group.drop_duplicates(["anchor", "stretch"])
        found = repeated_strings(group["body"].tolist(), group["n"].tolist(), size)
        out = [(a, s, lo, hi) for a, s, spans in zip(group["anchor"], group["stretch"], found, strict=True) for lo, hi in spans]
        return pd.DataFrame(out, columns=["anchor", "stretch", "lo", "hi"]) if out else None
    return work


def _each_start(size: int):
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                if part.empty:
                    continue
                lengths = part["body"].map(len).to_numpy()
                owner = np.repeat(np.arange(len(part)), lengths - size + 1)
                first = np.cumsum(lengths - size + 1) - (lengths - size + 1)
                place = np.arange(len(owner)) - first[owner]
                hashed = _hashes(np.frombuffer(b"".join(part["body"]), np.uint8), size)
                hashed = hashed[(np.cumsum(lengths) - lengths)[owner] + place]
                columns = {c: part[c].to_numpy()[owner] for c in ("anchor", "stretch", "n")}
                yield pd.DataFrame({**columns, "string": hashed.view(np.int64), "lo": place})
    return work


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted ranges that touch or overlap become one."""
    for batch in batches:
        rows = []
        for spans in batch["spans"]:
            done: list[dict[str, int]] = []
            for span in spans:
                if done and done[-1]["hi"] >= span["lo"]:
                    done[-1]["hi"] = max(done[-1]["hi"], span["hi"])
                else:
                    done.append({"lo": span["lo"], "hi": span["hi"]})
            rows.append(done)
        yield batch.assign(spans=pd.Series(rows, batch.index, object))


@F.pandas_udf(BinaryType())
def _rest(texts: pd.Series, removed: pd.Series) -> pd.Series:
    out = []
    for text, spans in zip(texts, removed, strict=True):
        text, at, parts = (text or "").encode(), 0, []
        for span in [] if spans is None else spans:
            parts.append(text[at : span["lo"]])
            at = span["hi"]
        out.append(b"".join([*parts, text[at:]]))
    return pd.Series(out, dtype=object)


def repeated_passages(docs: DataFrame, size: int = 200, anchor: int = 64, crowd: int = 2000, text_col: str = "text") -> DataFrame:
    """Where texts hold strings of ``size`` bytes that also start anywhere else.

    Returns ``t1, t2`` (two hashes of a text, see :func:`text_key`) and ``spans``, the ascending
    byte ranges ``(lo, hi)`` covered by such strings, for each text that has any.

    Strings that are equal share an *anchor*, the first short string in them with the least
    hash.  Start positions with one anchor form a stretch of text.  Anchors are counted first;
    most occur once, and their stretches go no further.  Equal stretches are counted together.
    Where all stretches of an anchor are equal there is nothing to sort.  Of the others, one of
    each is fetched from its text, and tasks build a suffix array over whole groups with one
    anchor.  A group of more than ``crowd`` different stretches is never gathered: its strings
    are hashed one by one and counted by Spark.
    """
    spark = docs.sparkSession
    keyed = docs.select(*text_key(text_col), F.col(text_col).alias("text")).where(F.octet_length("text") >= size)
    anchors = keyed.mapInPandas(_cut(size, anchor), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    repeated = spark.sparkContext.broadcast(bit_filter(anchors.where("n > 1"), F.col("anchor")))
    cut = cut_lineage(keyed.mapInPandas(_cut(size, anchor, repeated), STRETCH))
    stretches = cut.groupBy("anchor", "stretch").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("t1", "t2", "start", "starts")).alias("first"))
    groups = stretches.groupBy("anchor").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("crowd")).where("total > 1")
    shared = cut_lineage(stretches.join(groups, "anchor").select("anchor", "stretch", "n", "crowd", "first.*"))
    alike = shared.where("crowd = 1").select("anchor", "stretch", F.lit(0).cast("long").alias("lo"), F.col("starts").alias("hi"))
    parts = (shared.where("crowd > 1").groupBy("t1", "t2")
             .agg(F.collect_list(F.struct("anchor", "stretch", "start", "starts", "n", "crowd")).alias("parts")))
    wanted = spark.sparkContext.broadcast(bit_filter(shared.where("crowd > 1"), F.col("t1")))
    texts = keyed.mapInPandas(_once(wanted), keyed.schema)
    fetched = cut_lineage(texts.join(parts, ["t1", "t2"]).select("text", "parts").mapInPandas(_fetch(size), FETCHED))
    near = (fetched.where(F.col("crowd") <= crowd).repartition("anchor").sortWithinPartitions("anchor", "stretch")
            .mapInPandas(whole_groups("anchor", _sorted_groups(size)), FOUND))
    each = (fetched.where(F.col("crowd") > crowd).dropDuplicates(["anchor", "stretch"]).select("anchor", "stretch", "n", "body")
            .mapInPandas(_each_start(size), "anchor long, stretch long, n long, string long, lo long"))
    common = each.groupBy("anchor", "string").agg(F.sum("n").alias("total")).where("total > 1").select("anchor", "string")
    single = each.join(common, ["anchor", "string"], "left_semi").select("anchor", "stretch", "lo", (F.col("lo") + 1).alias("hi"))
    # Both sides are shuffled as they are, so adaptive execution can split a stretch found very often.
    found = cut.select("t1", "t2", "anchor", "stretch", "start").join(alike.union(near).union(single), ["anchor", "stretch"])
    spans = found.select("t1", "t2", F.struct((F.col("start") + F.col("lo")).alias("lo"), (F.col("start") + F.col("hi") - 1 + size).alias("hi")).alias("span"))
    return (spans.groupBy("t1", "t2").agg(F.array_sort(F.collect_set("span")).alias("spans"))
            .mapInPandas(_joined, "t1 long, t2 long, spans array<struct<lo: long, hi: long>>"))


def text_key(text_col: str) -> list[Column]:
    """Two independent 64-bit hashes that stand for a text."""
    return [F.xxhash64(text_col).alias("t1"), F.xxhash64(F.lit(1), F.col(text_col)).alias("t2")]


def without_repeats(docs: DataFrame, size: int = 200, text_col: str = "text", **limits: int) -> DataFrame:
    """Take every byte out that a string of ``size`` bytes occurring more than once covers.

    Texts are UTF-8 bytes; strings lie within one text, may overlap and are judged on the whole
    input.  Adds ``kept`` (the remaining bytes, binary, since a cut may fall inside a character)
    and ``removed`` (ascending byte ranges ``lo, hi`` that went), with underscores where ``docs``
    has such columns.  Null texts keep nothing; repeated rows repeat each other; an empty table
    gives an empty one; all other columns stay.
    """
    kept, removed, t1, t2 = (fresh(docs, c) for c in ("kept", "removed", "t1", "t2"))
    spans = repeated_passages(docs, size, text_col=text_col, **limits).toDF(t1, t2, removed)
    keys = text_key(text_col)
    found = docs.withColumns({t1: keys[0], t2: keys[1]}).join(spans, [t1, t2], "left").drop(t1, t2)
    whole = F.coalesce(F.encode(text_col, "UTF-8"), F.lit(b""))
    return (found.withColumn(kept, F.when(F.col(removed).isNull(), whole).otherwise(_rest(text_col, removed)))
            .withColumn(removed, F.coalesce(removed, F.array().cast("array<struct<lo: long, hi: long>>"))))


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of ``documents`` goes with repeated strings of 200 bytes, and a digest of the rest."""
    docs = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(removed, 0L, (n, s) -> n + s.hi - s.lo)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
