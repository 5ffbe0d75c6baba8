"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldwise.llm.common import read_table
from foldwise.session import cut_lineage

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = f"{PIECE}, sequence_id long, offset long, open boolean"
_FIELDS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
#: Pieces of unfinished sequences that one task packs again.
MERGE_ROWS = 250_000


class _Seen(dict):
    """Token ids by word; a word looked up for the first time gets a place to be filled."""

    def __init__(self):
        self.new: list[tuple[bytes, bytearray]] = []

    def __missing__(self, word: bytes) -> bytearray:
        self[word] = place = bytearray()
        self.new.append((word, place))
        return place


class WordTokens:
    """Token ids of texts, as little-endian 32-bit bytes, remembered word by word.

    Suits tokenizers that ignore the case of letters, drop white space and never join
    characters across it: the ids of a text are then those of its words in lower case.
    Texts that hold a special token, in any case, are looked up as they are written.
    Forgets everything once ``limit`` words are known, so memory stays bounded.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 1_000_000):
        self.tokenizer, self.limit, self.known = tokenizer, limit, _Seen()
        self.special = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]

    def _words(self, text: str) -> list[bytes]:
        plain = text.encode()
        lower = plain.lower()
        return (plain if any(s in lower for s in self.special) else lower).split()

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > self.limit:
            self.known = _Seen()
        known = self.known
        found = [list(map(known.__getitem__, self._words(text))) for text in texts]
        encoded = self.tokenizer.encode_batch_fast([word.decode() for word, _ in known.new], add_special_tokens=False)
        for (word, place), e in zip(known.new, encoded, strict=True):
            ids = e.ids
            known[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
            place += packed
        known.new.clear()
        yield from map(b"".join, found)


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """One :class:`WordTokens` per Python worker, so tasks know the words of earlier ones."""
    return WordTokens(Tokenizer.from_str(vocabulary))


def pack_pieces(pieces: Iterable[tuple[int, tuple]], window: int, open_windows: int) -> Iterator[tuple[list[tuple], bool]]:
    """Place pieces ``(length, row)`` online; yield ``(rows, unfinished)`` per window.

    Each piece goes to the open window that it fills best.  If it fits in none and all
    places are taken, the fullest window is closed to make room for a new one.
    """
    free: list[tuple[int, int]] = []  # (room left, window), ascending
    held: dict[int, list[tuple]] = {}
    made = 0
    for length, row in pieces:
        if length >= window:
            yield [row], False
            continue
        at = bisect_left(free, (length, -1))
        if at < len(free):
            room, which = free.pop(at)
        else:
            if len(free) >= open_windows:
                yield held.pop(free.pop(0)[1]), False
            room, which, made = window, made, made + 1
            held[which] = []
        held[which].append(row)
        if room == length:
            yield held.pop(which), False
        else:
            insort(free, (room - length, which))
    for rows in held.values():
        yield rows, True


def _placed(pieces: Iterable[tuple], window: int, open_windows: int, turn: int, last: bool) -> Iterator[pd.DataFrame]:
    """Rows of PACKED; ids hold the turn, the partition and a count, so they never repeat."""
    first = (turn << 56) + (TaskContext.get().partitionId() << 32)
    out: list[tuple] = []
    for n, (rows, unfinished) in enumerate(pack_pieces(((p[2], p) for p in pieces), window, open_windows)):
        offset = 0
        for row in rows:
            out.append((*row, first + n, offset, unfinished and not last))
            offset += row[2]
        if len(out) >= 20_000:
            yield pd.DataFrame(out, columns=[*_FIELDS, "sequence_id", "offset", "open"])
            out = []
    if out:
        yield pd.DataFrame(out, columns=[*_FIELDS, "sequence_id", "offset", "open"])


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 2048, open_windows: int = 64, end_id: int = 1) -> DataFrame:
    """Cut every document's token ids into pieces and lay the pieces out in sequences.

    Returns per piece: the id, ``start`` and ``length`` in the document's ids (``end_id``
    closes each document), ``ids_crc32`` of the piece's little-endian 32-bit ids,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in it.  Each id lies in exactly one piece
    and sequences have no gaps.  Null and empty texts hold only ``end_id``; repeated rows
    are packed as often as they occur; an empty table gives an empty result; other columns
    are not used.

    Long documents fill whole sequences first; what remains is placed online, with at most
    ``open_windows`` unfinished sequences per partition.  The pieces of sequences that are
    unfinished at the end are packed again, by ever fewer tasks, longest pieces first.  The
    tokenizer must ignore case and white space (see :class:`WordTokens`).
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())  # a fixed vocabulary, 2 MB
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = word_tokens(vocabulary.value)
        for batch in batches:
            for at in range(0, len(batch), 16):
                part = batch.iloc[at : at + 16]
                for doc_id, ids in zip(part["id"], tokens([x or "" for x in part["text"]]), strict=True):
                    ids += end
                    n = len(ids) // 4
                    for start in range(0, n, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        yield doc_id, start, len(piece) // 4, zlib.crc32(piece), n

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    packed = cut_lineage(rows.mapInPandas(lambda b: _placed(cut(b), window, open_windows, 0, False), PACKED))
    done, rest, turn = [packed.where("not open")], packed.where("open"), 0
    while n := rest.count():
        turn, tasks = turn + 1, -(-n // MERGE_ROWS)
        again = lambda batches, turn=turn, last=tasks == 1: _placed(
            (row for b in batches for row in b.itertuples(index=False, name=None)), window, open_windows, turn, last)
        dealt = rest.select(*_FIELDS).repartition(tasks, "doc_id", "start")
        packed = cut_lineage(dealt.sortWithinPartitions(F.desc("length"), "doc_id", "start").mapInPandas(again, PACKED))
        done.append(packed.where("not open"))
        rest = packed.where("open")
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.drop("open").withColumnRenamed("doc_id", id_col)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens.

    The vocabulary file is looked up in ``tokenizer_dir``, else in ``$TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
