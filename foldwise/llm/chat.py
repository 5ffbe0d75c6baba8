"""Chat formatting whose output can be read back exactly.

Conversations are rendered with a small template.  A deterministic parser reads every
rendering again; turns that come back changed contain control strings and are escaped,
until what is read equals what was written.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A turn is "### Role: text", a line with "</turn>" ends it; known roles are written with a capital.
ROLES = {"system": "System", "user": "User", "assistant": "Assistant", "tool": "Tool"}
END = "\n</turn>\n"
_NAMES = {written: role for role, written in ROLES.items()}
#: Control strings, also with backslashes before them, which is how texts quote them.
CONTROL = re.compile(r"(\\*)(### [^:\n]*: |</turn>)")
_HEADER = re.compile(r"### ([^:\n]*): ")

Turn = tuple[str, str]
Span = tuple[int, int]


def escape(text: str) -> str:
    """Put a backslash before every control string."""
    return CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """Take one backslash away from every control string that has any."""
    return CONTROL.sub(lambda m: m[1][1:] + m[2], text)


def render(turns: list[Turn], escaped: set[int]) -> tuple[str, list[Span]]:
    """The conversation as one string, and where each turn's text lies in it."""
    out, spans, at = [], [], 0
    for i, (role, text) in enumerate(turns):
        head = f"### {ROLES.get(role) or '=' + quote(role, safe='')}: "
        body = escape(text) if i in escaped else text
        spans.append((at + len(head), at + len(head) + len(body)))
        out += (head, body, END)
        at = spans[-1][1] + len(END)
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str, Span]]:
    """``(role, text, where the text lies)`` of each turn, read by the template's grammar.

    A header is expected where a turn may start; its text reaches to the next end mark.
    Reading stops where the grammar is broken.
    """
    turns, at = [], 0
    while (head := _HEADER.match(formatted, at)) and (end := formatted.find(END, head.end())) >= 0:
        name = head[1]
        role = unquote(name[1:]) if name.startswith("=") else _NAMES.get(name, name)
        turns.append((role, unescape(formatted[head.end() : end]), (head.end(), end)))
        at = end + len(END)
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[Span]]:
    """Render, read back, and escape what conflicts, until both are identical."""
    escaped: set[int] = set()
    while True:
        formatted, spans = render(turns, escaped)
        back = parse(formatted)
        if [(role, text) for role, text, _ in back] == turns:
            return formatted, spans
        # A text can only break its own turn, so reading turns one by one finds all that conflict.
        escaped |= {i for i, turn in enumerate(turns) if [b[:2] for b in parse(render([turn], set())[0])] != [turn]}


def format_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learned: str = "assistant") -> DataFrame:
    """One training string per conversation, with the parts that count towards the loss.

    Returns the id, ``formatted`` and ``loss``, an array of ``start`` and ``stop`` in code
    points around every text of the role ``learned``.  Rows are put in order of their turn
    (null first, ties by role and text); repeated rows are turns of their own.  Null roles
    and texts count as empty; rows without an id form one conversation; an empty table gives
    an empty result; other columns are not used.  A conversation is formatted by one task.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), empty(role_col).alias("role"), empty(text_col).alias("text"))))
    told = rows.groupBy(F.col(id_col).alias("id")).agg(turns.alias("turns")).select("id", "turns.role", "turns.text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for id_, roles, texts in batch.itertuples(index=False, name=None):
                formatted, spans = format_turns(list(zip(roles, texts, strict=True)))
                out.append((id_, formatted, [s for s, role in zip(spans, roles, strict=True) if role == learned]))
            yield pd.DataFrame(out, columns=["id", "formatted", "loss"]).astype({"id": batch["id"].dtype})
    return (told.mapInPandas(run, f"id {told.dtypes[0][1]}, formatted string, loss array<struct<start:long,stop:long>>")
            .withColumnRenamed("id", id_col))


def read_back(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What a reader of :func:`format_conversations` recovers, as counts and digests.

    Returns the id, ``n_turns``, ``turns_sha256`` (role and text of every turn, each followed
    by a line break), ``loss_chars`` and ``loss_sha256`` (the learned texts, unescaped) and
    ``formatted_chars``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = lambda text: sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            out = []
            for id_, text, starts, stops in batch.itertuples(index=False, name=None):
                turns = parse(text)
                loss = "".join(unescape(text[a:b]) for a, b in zip(starts, stops, strict=True))
                out.append((id_, len(turns), digest("".join(f"{role}\n{said}\n" for role, said, _ in turns)),
                            len(loss), digest(loss), len(text)))
            yield pd.DataFrame(out, columns=["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                             "formatted_chars"]).astype({"id": batch["id"].dtype})
    rows = formatted.select(F.col(id_col).alias("id"), "formatted", "loss.start", "loss.stop")
    return rows.mapInPandas(run, f"id {rows.dtypes[0][1]}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                            "formatted_chars long").withColumnRenamed("id", id_col)
