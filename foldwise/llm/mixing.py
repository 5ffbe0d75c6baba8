"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.common import read_table, word_array
from foldwise.operators.ranks import group_positions
from foldwise.session import cut_lineage

#: Turns of Newton's method at most; it needs four to eight.
TURNS = 40
#: Relative error of a source's words at which a solution counts as found.
ERROR = 1e-6


def capped_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Share ``total`` words among ``sources(key, words, weight)`` by weight.

    No source gets more than ``most`` times its words; what it cannot take is shared again
    among the others by weight.  All shares are then ``weight * level``, cut at each
    source's limit, for one common level, found from running sums in the order in which
    sources reach their limits.  The table has one row per source.
    """
    full = F.col("words") * F.lit(float(most))
    order = Window.orderBy(full / F.col("weight"), "key")
    level = (F.lit(float(total)) - F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
             ) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", level)
    common = levels.where(F.col("level") <= full / F.col("weight")).agg(F.max("level").alias("common"))
    return levels.crossJoin(F.broadcast(common)).select(  # one row on the right
        "key", "words", F.least(full, F.coalesce(F.col("weight") * F.col("common"), full)).alias("target"))


def solve_tilts(lengths: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Per source the ``tilt`` that makes its expected words meet its target.

    Among all rates up to ``most``, those closest to one copy of each document (in relative
    entropy) have the form ``exp(tilt * size / mean size)``.  Each turn adds up, for all
    sources at once, the expected words and their slope over ``lengths(key, size, n)``, and
    takes a Newton step on their logarithm, halved towards known bounds if it leaves them.
    Sources that take all they can have no finite tilt and get null.
    """
    mean = lengths.groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    lengths = cut_lineage(lengths.join(mean, "key").withColumn("x", F.col("size") / F.col("mean")).where("size > 0"))
    state = cut_lineage(targets.where(F.col("target") < F.col("words") * most * (1 - ERROR)).select(
        "key", "target", F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"), F.lit(1.0).alias("error")))
    for _ in range(TURNS):
        rate = F.exp(F.least(F.col("tilt") * F.col("x"), F.lit(700.0)))
        words = F.col("n") * F.col("size") * F.least(rate, F.lit(float(most)))
        sums = lengths.join(state, "key").groupBy("key", "target", "tilt", "low", "high").agg(
            F.sum(words).alias("got"), F.sum(F.when(rate < most, words * F.col("x")).otherwise(0.0)).alias("slope"))
        over = F.col("got") > F.col("target")
        sums = sums.withColumns({"low": F.when(over, F.col("low")).otherwise(F.col("tilt")),
                                 "high": F.when(over, F.col("tilt")).otherwise(F.col("high")),
                                 "error": F.abs(F.col("got") / F.col("target") - 1)})
        step = F.col("tilt") - F.log(F.col("got") / F.col("target")) * F.col("got") / F.col("slope")
        inside = (F.col("slope") > 0) & (F.col("got") > 0) & (step > F.coalesce("low", step - 1)) & (step < F.coalesce("high", step + 1))
        halved = F.coalesce((F.col("low") + F.col("high")) / 2, F.col("low") * 2 + 1, F.col("high") * 2 - 1)
        state = cut_lineage(sums.select("key", "target", F.when(F.col("error") < ERROR, F.col("tilt")).when(inside, step)
                                        .otherwise(halved).alias("tilt"), "low", "high", "error"))
        if (state.agg(F.max("error")).first()[0] or 0.0) < ERROR:
            break
    return state.select("key", "tilt")


def _whole_copies(most: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Per source: copies of all documents of one size, the error carried on to shorter ones."""
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows, carry, out = rows.sort_values("size", ascending=False), 0.0, []
        for size, n, rate in zip(rows["size"], rows["n"], rows["rate"], strict=True):
            given = min(max(round(n * rate + (carry / size if size else 0.0)), 0), most * n)
            carry += (n * rate - given) * size
            out.append(given)
        return rows.assign(given=out)[["key", "size", "n", "rate", "given"]]
    return work


def mix_sources(docs: DataFrame, weight: Callable[[Column], Column], share: float, most: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often to take each document so that sources meet their target weights in words.

    ``weight`` maps a source's place (from 1, by code point, null last) to its weight; the
    mix holds ``share`` times all words.  Returns per row of ``docs`` its id, ``size`` in
    words, ``source_size``, ``target`` (of its source), ``taken`` (words taken, repeats
    counted), ``copies``, ``rate`` (the balanced rate before rounding) and the source.

    Rates are rounded per source and document length, longest first, so a source misses
    its target by less than its shortest documents.  Which documents of one length get the
    extra copy depends on a hash of the id alone, so reruns agree.  Null and empty texts have
    size 0; a null source is a source; repeated rows count each; an empty table gives an
    empty result; other columns are not used.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    sized = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), key.alias("key"),
                                    F.size(word_array(F.col(text_col))).cast("long").alias("size")))
    lengths = cut_lineage(sized.groupBy("key", "size").agg(F.count(F.lit(1)).alias("n")))
    place = F.row_number().over(Window.orderBy(F.col("key") == "", "key"))
    sources = cut_lineage(lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("words"))
                          .withColumn("weight", weight(place).cast("double")))
    total, rows = sources.agg(F.sum("words")).first()[0] or 0, sized.count()
    targets = cut_lineage(capped_targets(sources, share * total, most))

    rate = F.when(F.col("tilt").isNull(), F.lit(float(most))).otherwise(
        F.least(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(700.0))), F.lit(float(most))))
    mean = lengths.groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    rates = lengths.join(mean, "key").join(solve_tilts(lengths, targets, most), "key", "left").select(
        "key", "size", "n", F.coalesce(rate, F.lit(1.0)).alias("rate"))
    given = rates.groupBy("key").applyInPandas(_whole_copies(most), "key string, size long, n long, rate double, given long")
    given = cut_lineage(given.withColumn("cell", F.xxhash64("key", "size")).join(targets, "key"))

    placed = group_positions(sized.withColumn("cell", F.xxhash64("key", "size")), "cell", "id", "mix", "place_",
                             salts=max(64, rows // 250_000))
    each = F.floor(F.col("given") / F.col("n"))
    copies = (each + (F.col("place_") < F.col("given") - each * F.col("n")).cast("long")).cast("long")
    return placed.join(given.drop("key", "size"), "cell").select(
        F.col("id").alias(id_col), "size", F.col("words").alias("source_size"), "target",
        (copies * F.col("size")).alias("taken"), copies.alias("copies"), "rate", F.col("source").alias(source_col))


def by_turns(place: Column) -> Column:
    """Weights 5, 2, 1, repeating."""
    return F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), F.pmod(place - 1, F.lit(3)) + 1)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table mixed to one and a half times its words, weights 5, 2, 1 by turns."""
    return mix_sources(read_table(spark, data_dir, "documents"), by_turns, 1.5)
