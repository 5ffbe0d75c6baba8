"""Quality rules: what a text looks like, and which of its lines its whole host repeats.

Everything here is DataFrame and SQL functions, evaluated inside Spark's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.common import SPACE, fresh, join_few, read_table, word_array
from foldwise.session import cut_lineage

#: A line is boilerplate when at least this many of a host's different texts have it, however large the host is.
LINE_TEXTS = 10
#: Lines with fewer words, or with more characters of code, are no boilerplate: they recur in good texts.
LINE_WORDS, LINE_CODE = 4, 2
CODE = "(){}[]<>=;_+*\\\"'"
#: Texts that share this much of their five-word windows are copies of each other and count once.
COPIED = 0.5
#: Least window hashes kept of a text to estimate what it shares, and those by which copies are found.
SKETCH, KEYS = 256, 16
#: A document is depleted when boilerplate makes up more than this share of its words.
DEPLETED = 0.5
#: Fewer words than this fail the basic rules.
LEAST_WORDS = 50

SYMBOLS = "#*$%&|<>"


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur more than once in the text.

    Windows are hashed and sorted with their places, so repeats stand side by side; sorted
    again by place, each repeated window adds the words that the one before did not cover.
    """
    # The optimizer may put the expression behind ``words`` into this one, for a filter above;
    # within the lambda it is a name, so a text is split once and not once per window.
    return F.transform(F.array(words), _repeated)[0]


def _repeated(words: Column) -> Column:
    windows = F.when(F.size(words) > 3, F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))
    by_hash = F.sort_array(windows)
    one = F.array(F.lit(0))

    def places(found: Column) -> Column:
        same = lambda x, k: F.get(found, k)["h"].eqNullSafe(x["h"])
        twice = lambda x, k: same(x, k - 1) | same(x, k + 1)
        return F.sort_array(F.transform(F.filter(found, twice), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))),
                           F.lit(0), lambda total, x: total + x)
    # A one-element array around a value names it, so that it is computed only once.
    return F.coalesce(F.transform(F.array(by_hash), lambda found: F.transform(
        F.array(places(found)), covered)[0])[0], F.lit(0)).cast("long")


def basic_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``.

    Words are runs without ASCII white space.  Duplicate lines are lines with a word that
    equal an earlier line.  Null texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, lines = fresh(docs, "words_"), F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn(words, word_array(F.col(text_col))).withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long"),
        "n_repeat_words": repeated_words(F.col(words))})
    return docs.drop(words).withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                                       | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def host_key(host_col: str) -> Column:
    """The host as a string that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(host_col).cast("string")), F.lit(""))


def document_lines(docs: DataFrame, id_col: str, text_col: str, host_col: str, line_words: int = LINE_WORDS) -> DataFrame:
    """``(id, host, same, at, line, words)``: the hashed lines of each text with ``line_words`` words and little code.

    Lines are normalized: lower case, digits as zeros, white space as one space.  ``same``
    hashes the whole text, ``at`` is the line's place.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), host_key(host_col).alias("host"),
                       F.xxhash64(text).alias("same"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower("line"), SPACE + "+", " "), "[0-9]", "0"))
    # Judged on the line as it is, which is cheap, before the others are normalized.
    prose = F.col("line").rlike(rf"(?:\S++\s++){{{line_words - 1}}}+\S") & (
        F.length("line") - F.length(F.translate("line", CODE, "")) <= LINE_CODE)
    return rows.where(prose).withColumn("line", plain).withColumns({
        "words": F.length("line") - F.length(F.replace(F.col("line"), F.lit(" "))) + 1, "line": F.xxhash64("line")})


def repeated_lines(lines: DataFrame, text: str, line_texts: int = LINE_TEXTS) -> DataFrame:
    """``(host, line)`` of the lines that too many of a host's texts have, equal ``text`` counting once."""
    found = lines.groupBy("host", "line", text).agg(F.lit(1).alias("one")).groupBy("host", "line").agg(F.count("one").alias("n"))
    return found.where(F.col("n") >= line_texts).select("host", "line")


def window_sketch(text: Column) -> Column:
    """The least hashes of a text's five-word windows, in order."""
    def least(words: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 5, F.lit(0))),
                              lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(5)]))
        return F.slice(F.array_sort(F.array_distinct(windows)), 1, SKETCH)
    return F.transform(F.array(word_array(F.lower(text))), least)[0]


def copied_texts(texts: DataFrame) -> DataFrame:
    """``(host, same, copy_of)`` for each text of ``texts(host, same, sketch)`` that is a near copy of another.

    Near copies share some of their least hashes.  Each text is compared with the first text
    that has the same hash, so the work grows with the number of texts and not of pairs.
    """
    keys = texts.select("host", "same", F.explode(F.slice("sketch", 1, KEYS)).alias("key"))
    first = cut_lineage(keys.groupBy("host", "key").agg(F.min("same").alias("copy_of"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").drop("n"))
    pairs = join_few(keys, first, ["host", "key"], "inner").where("same <> copy_of").select("host", "same", "copy_of").distinct()
    others = texts.select("host", F.col("same").alias("copy_of"), F.col("sketch").alias("other"))
    both = F.slice(F.array_sort(F.array_union("sketch", "other")), 1, SKETCH)
    shared = F.size(F.array_intersect(both, F.array_intersect("sketch", "other")))
    return (pairs.join(texts, ["host", "same"]).join(others, ["host", "copy_of"]).where(shared >= COPIED * F.size(both))
            .groupBy("host", "same").agg(F.min("copy_of").alias("copy_of")))


def boilerplate_places(docs: DataFrame, id_col: str, text_col: str, host_col: str, line_texts: int = LINE_TEXTS,
                       line_words: int = LINE_WORDS) -> DataFrame:
    """``(id, same, places, removed)``: where each text has boilerplate, and its words there.

    Lines count across different texts only: a text is no boilerplate for being copied often,
    with or without changes.  Near copies are looked for among texts with repeated lines.
    """
    lines = document_lines(docs, id_col, text_col, host_col, line_words)
    hit = cut_lineage(join_few(lines, cut_lineage(repeated_lines(lines, "same", line_texts)), ["host", "line"], "inner"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(host_key(host_col).alias("host"), F.xxhash64(text).alias("same"), text.alias("text"))
    texts = join_few(texts, cut_lineage(hit.select("host", "same").distinct()), ["host", "same"], "left_semi")
    sketches = cut_lineage(texts.select("host", "same", window_sketch(F.col("text")).alias("sketch")).dropDuplicates(["host", "same"]))
    counted = hit.select("host", "line", "same").distinct().join(copied_texts(sketches), ["host", "same"], "left")
    common = cut_lineage(repeated_lines(counted.withColumn("text", F.coalesce("copy_of", "same")), "text", line_texts))
    return cut_lineage(join_few(hit, common, ["host", "line"], "inner").groupBy("id", "same").agg(
        F.collect_set(F.struct("at", "words")).alias("hit")).select(
        "id", "same", F.transform("hit", lambda x: x["at"]).alias("places"),
        F.aggregate("hit", F.lit(0), lambda total, x: total + x["words"]).cast("long").alias("removed")))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    line_texts: int = LINE_TEXTS, line_words: int = LINE_WORDS) -> DataFrame:
    """Add the basic measures, ``n_removed_words``, ``boilerplate`` (places of lines) and ``kept``.

    A document is kept if it passes the basic rules and if lines that its host repeats
    across otherwise different documents make up at most half of its words.  A line counts from
    ``line_texts`` documents and ``line_words`` words on, if it has at most two characters of code,
    so code, brackets and headings stay however large the host is.  Null and empty texts have no words and fail; a null host is a host; repeated rows are judged alike; an empty table gives an
    empty result.  Columns of ``docs`` with a name of the added ones are replaced.
    """
    added = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "n_removed_words", "boilerplate", "kept"}
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added and c not in (id_col, text_col, host_col)])
    places = boilerplate_places(docs, id_col, text_col, host_col, line_texts, line_words)
    key, same = fresh(docs, "key_"), fresh(docs, "same_")
    places = places.select(F.col("id").alias(key), F.col("same").alias(same), F.col("places").alias("boilerplate"),
                           F.col("removed").alias("n_removed_words"))
    measured = basic_measures(docs.withColumns({key: F.col(id_col), same: F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))}), text_col)
    removed = F.coalesce("n_removed_words", F.lit(0))
    return join_few(measured, places, [key, same]).drop(key, same).withColumns({
        "n_removed_words": removed, "kept": ~F.col("base_failed") & (removed <= DEPLETED * F.col("n_words"))})


def without_boilerplate(judged: DataFrame, text_col: str = "text") -> DataFrame:
    """Take the lines found by :func:`judge_documents` out of the texts."""
    rest = F.filter(F.split(text_col, "\n"), lambda line, at: ~F.array_contains("boilerplate", at))
    return judged.withColumn(text_col, F.when(F.col("boilerplate").isNull(), F.col(text_col)).otherwise(F.array_join(rest, "\n")))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every row of the ``documents`` table, each source being a host."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return judge_documents(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                        "base_failed", "kept", "n_removed_words")
