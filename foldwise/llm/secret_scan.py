"""Finding credentials, told from published examples by who else has them."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.common import fresh, join_few, read_table
from foldwise.session import cut_lineage

#: Kinds in the order in which spans of one start are listed; the first three always count.
KINDS = ("assign", "access", "hex", "key", "url", "jwt", "opaque")

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Private key blocks, passwords in addresses, signed tokens, long mixed strings.
KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?")
URL = re.compile(r"(?<=://)[^\s/:@]{1,256}:[^\s/:@]{6,256}(?=@)")
JWT = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+")
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{24,}")

#: Random strings change between capitals, small letters and digits at about 45% of their places
#: (words that start with a capital not counted), names and addresses at far fewer.
CHANGES = re.compile(r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
RANDOM = 0.25
#: Hexadecimal strings after such words are checksums or versions.  They are listed, but not live.
CHECKSUM = re.compile(r"(?i:\b(?:commit|revision|checksum|digest|etag|sha-?[0-9]*|md5|crc32)(?:sum)?\b[\s\"'`:=#(]{0,4})\Z")

#: A credential found with at least this many owners, or in this many repositories of more
#: than one owner, is a published example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 5, 50

_FOUND = ("id {0}, owner string, repository string, n_assign long, n_access long, n_hex long, base_sha256 string, "
          "found array<struct<start:long,rank:int,stop:long,value:long,checksum:boolean>>")


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, rank of the kind, end, credential)`` of everything that looks like a credential."""
    found, low = [], text.lower()
    if any(word in low for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    if "PRIVATE KEY-----" in text:
        found += [(m.start(), 3, m.end(), m[0]) for m in KEY.finditer(text)]
    if "://" in text:
        found += [(m.start(), 4, m.end(), m[0]) for m in URL.finditer(text)]
    if "eyJ" in text:
        found += [(m.start(), 5, m.end(), m[0]) for m in JWT.finditer(text)]
    found.sort()
    starts, ends = [s for s, *_ in found], [*accumulate((e for _, _, e, _ in found), max)]
    for m in OPAQUE.finditer(text):
        word = m[0]
        mixed = any(c.isdigit() for c in word) and word.lower() != word and word.upper() != word
        if mixed and len(set(word)) >= 12 and len(CHANGES.findall(word)) >= RANDOM * len(word):
            before = bisect_left(starts, m.end())
            if not before or ends[before - 1] <= m.start():
                found.append((m.start(), 6, m.end(), word))
    return sorted(found)


def listed(spans: list[tuple]) -> str:
    return ",".join(f"{KINDS[rank]}:{start}:{end}" for start, rank, end, _ in spans)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for id_, owner, repository, text in batch.itertuples(index=False, name=None):
            found = find_spans(text or "")
            base = [x for x in found if x[1] < 3]
            ranks = [x[1] for x in base]
            spans = [(s, r, e, xxhash.xxh3_64_intdigest(v.encode()) - 2**63,
                      r == 2 and CHECKSUM.search(text, max(s - 20, 0), s) is not None) for s, r, e, v in found]
            rows.append((id_, owner, repository, ranks.count(0), ranks.count(1), ranks.count(2),
                         hashlib.sha256(listed(base).encode()).hexdigest(), spans))
        yield pd.DataFrame(rows, columns=["id", "owner", "repository", "n_assign", "n_access", "n_hex", "base_sha256", "found"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str = "doc_id") -> DataFrame:
    """Find credentials in every text and judge them by their spread over the whole corpus.

    Returns per row of ``docs`` its id, ``n_assign``, ``n_access``, ``n_hex`` and
    ``base_sha256`` (the three basic kinds, whoever has them), ``spans`` (these and the
    further kinds that are live, as ``kind:start:end`` in code points) and ``live``, an array
    of all spans whose credential few owners have: those are to be removed.  A credential
    that many owners or repositories share is an example from some manual and is left, as are
    hexadecimal strings that the text calls a checksum or a version.
    Null and empty texts have no spans; null owners and repositories count as one each;
    repeated rows count once towards the spread; an empty table gives an empty result;
    other columns are not used.

    Only hashes of candidates are shuffled, counted first per owner and repository.
    """
    id_type = docs.select(id_col).dtypes[0][1]
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), name(owner_col).alias("owner"), name(repository_col).alias("repository"),
                       F.col(text_col).alias("text"))
    scanned = cut_lineage(rows.mapInPandas(_scan, _FOUND.format(id_type))).withColumn("row", F.monotonically_increasing_id())
    spans = scanned.where(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("span"))
    spread = (spans.select(F.col("span.value").alias("value"), "owner", "repository").distinct()
              .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
              .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    examples = spread.where((F.col("owners") >= EXAMPLE_OWNERS) | (F.col("owners") > 1) & (F.col("repositories") >= EXAMPLE_REPOSITORIES))
    judged = spans.withColumn("value", F.col("span.value")).join(examples.select("value", F.lit(True).alias("example")), "value", "left")
    live = F.col("example").isNull() & ~F.col("span.checksum")
    kind = F.element_at(F.array(*[F.lit(k) for k in KINDS]), F.col("span.rank") + 1)
    span = F.struct(F.col("span.start").alias("start"), F.col("span.rank").alias("rank"), F.col("span.stop").alias("stop"), kind.alias("kind"))
    lists = cut_lineage(judged.groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(live | (F.col("span.rank") < 3), span))).alias("all"),
        F.sort_array(F.collect_list(F.when(live, span))).alias("live")))
    written = F.array_join(F.transform("all", lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
    return join_few(scanned, lists, "row").select(
        F.col("id").alias(id_col), "n_assign", "n_access", "n_hex", "base_sha256",
        F.coalesce(written, F.lit("")).alias("spans"), F.coalesce("live", F.array().cast(lists.schema["live"].dataType)).alias("live"))


def without_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                    repository_col: str = "doc_id") -> DataFrame:
    """``docs`` with every live credential replaced by its kind in angle brackets.

    ``id_col`` must identify a row.  Of spans that overlap, the part not yet replaced goes too.
    """
    live = scan_secrets(docs, id_col, text_col, owner_col, repository_col).where(F.size("live") > 0)
    key, spans = fresh(docs, "key_"), fresh(docs, "live_")
    live = cut_lineage(live.select(F.col(id_col).alias(key), F.col("live").alias(spans)))
    text, start = F.col(text_col), F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def replace(done, span):
        new = F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")), F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.when(span["start"] >= done["at"], new).otherwise(done["out"]).alias("out"), F.greatest(done["at"], span["stop"]).alias("at"))
    whole = F.aggregate(spans, start, replace, lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    joined = join_few(docs.withColumn(key, F.col(id_col)), live, key)
    return joined.withColumn(text_col, F.when(F.col(spans).isNull(), text).otherwise(whole)).select(docs.columns)


def scanned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in the ``documents`` table; each document is a repository of its source."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
