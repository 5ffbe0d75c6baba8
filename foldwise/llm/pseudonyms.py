"""Pseudonyms for personal data that keep the format of what they replace.

Numbers, dates and the like are found, validated, and then permuted under a secret key by a
Feistel network over exactly the values that the format allows.  A card number becomes
another number with a right check digit, a date another date.  Equal values get equal
pseudonyms in every document, whatever their punctuation, so records stay linked; who has
the key can turn them back.
"""

from __future__ import annotations

import re
import secrets
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt, prod

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.common import read_table

#: Rounds of the Feistel network.
ROUNDS = 8
#: Session setting that holds the key as hexadecimal digits.
KEY_SETTING = "spark.foldwise.pseudonymKey"

_A, _Z = r"(?<![A-Za-z0-9])", r"(?![A-Za-z0-9])"
CARD = re.compile(rf"{_A}(?:\d{{13,19}}|\d{{4}}([ -])\d{{4}}\1\d{{4}}\1\d{{4}}|\d{{4}}([ -])\d{{6}}\2\d{{5}}){_Z}", re.ASCII)
IBAN = re.compile(rf"{_A}[A-Z]{{2}}\d\d(?:[A-Z0-9]{{11,30}}|(?: [A-Z0-9]{{4}}){{2,7}}(?: [A-Z0-9]{{1,3}})?){_Z}", re.ASCII)
SOCIAL = re.compile(rf"(?<![\w-])\d{{3}}-\d\d-\d{{4}}(?![\w-])", re.ASCII)
PHONE = re.compile(r"(?<![\w+])(?:(?:\+?1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|(?:\+?1[ .-])?\d{3}([.-])\d{3}\1\d{4}"
                   r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,4}){2,4}|\+\d{8,15})(?!\d)", re.ASCII)
ADDRESS = re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)", re.ASCII)
DATE = re.compile(r"(?<![\d./-])(?:(\d{4})-(\d\d)-(\d\d)|(\d\d?)([./])(\d\d?)\5(\d{4}))(?![\d/-]|\.\d)", re.ASCII)
MAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+")

_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()


class Permutation:
    """A keyed permutation of ``range(size)``, another one for every ``name`` and size.

    The number is split into two parts that take turns in being shifted by a keyed hash of
    the other.  The two parts may hold a few more values than ``size``; a result beyond it
    is permuted again until it falls inside, which keeps the mapping one to one.
    """

    def __init__(self, key: bytes, name: str, size: int):
        self.size, self.left = size, isqrt(size - 1) + 1
        self.right = -(-size // self.left)
        self.key, self.name = key, f"{name}:{size}".encode()

    def _shift(self, turn: int, value: int) -> int:
        return int.from_bytes(blake2b(b"%s:%d:%d" % (self.name, turn, value), key=self.key, digest_size=16).digest())

    def __call__(self, value: int, back: bool = False) -> int:
        while True:
            a, b = divmod(value, self.right)
            for turn in range(ROUNDS - 1, -1, -1) if back else range(ROUNDS):
                if turn % 2:
                    b = (b + (-1 if back else 1) * self._shift(turn, a)) % self.right
                else:
                    a = (a + (-1 if back else 1) * self._shift(turn, b)) % self.left
            value = a * self.right + b
            if value < self.size:
                return value


def luhn_digit(digits: str) -> str:
    """The digit that completes a card number."""
    doubled = (int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def iban_rest(code: str) -> int:
    """What an account number leaves when divided by 97; a valid one leaves 1."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97


def _refill(pattern: str, chars: str) -> str:
    """``chars`` in place of the ASCII letters and digits of ``pattern``."""
    rest = iter(chars)
    return "".join(next(rest) if c.isascii() and c.isalnum() else c for c in pattern)


def _permute_chars(p: Callable[[str, int], Permutation], name: str, chars: str, back: bool) -> str:
    """Digits become digits and letters letters of the same case, all depending on all."""
    bases = [(10, "0") if c.isdigit() else (26, "A" if c.isupper() else "a") for c in chars]
    value = 0
    for c, (base, zero) in zip(chars, bases, strict=True):
        value = value * base + ord(c) - ord(zero)
    shape = "".join(zero for _, zero in bases)
    value, out = p(f"{name}:{shape}", prod(b for b, _ in bases))(value, back), []
    for base, zero in reversed(bases):
        value, digit = divmod(value, base)
        out.append(chr(ord(zero) + digit))
    return "".join(reversed(out))


class Pseudonyms:
    """Finds personal data in texts and replaces it, or turns pseudonyms back."""

    def __init__(self, key: bytes):
        self.key, self.known = key, {}

    def permutation(self, name: str, size: int) -> Permutation:
        if (name, size) not in self.known:
            if len(self.known) > 10_000:
                self.known.clear()
            self.known[name, size] = Permutation(self.key, name, size)
        return self.known[name, size]

    def card(self, found: re.Match, back: bool) -> str | None:
        digits = re.sub(r"\D", "", found[0])
        if luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
            return None
        new = _permute_chars(self.permutation, "card", digits[:-1], back)
        return _refill(found[0], new + luhn_digit(new))

    def iban(self, found: re.Match, back: bool) -> str | None:
        code = found[0].replace(" ", "")
        if iban_rest(code) != 1:
            return None
        new = _permute_chars(self.permutation, f"iban {code[:2]}", code[4:], back)
        return _refill(found[0], f"{code[:2]}{98 - iban_rest(code[:2] + '00' + new):02d}{new}")

    def social(self, found: re.Match, back: bool) -> str | None:
        area, group, serial = map(int, found[0].split("-"))
        if area in (0, 666) or area >= 900 or not group or not serial:
            return None
        place = area - 1 - (area > 666)  # 898 areas, 99 groups, 9999 serials
        value = self.permutation("social", 898 * 99 * 9999)((place * 99 + group - 1) * 9999 + serial - 1, back)
        rest, serial = divmod(value, 9999)
        place, group = divmod(rest, 99)
        return f"{place + 1 + (place >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"

    def phone(self, found: re.Match, back: bool) -> str | None:
        digits = re.sub(r"\D", "", found[0])
        if not 8 <= len(digits) <= 15:
            return None
        keep = len(digits) - 10 if len(digits) > 10 else 2 if found[0][0] == "+" else 0  # the country
        return _refill(found[0], digits[:keep] + _permute_chars(self.permutation, "phone", digits[keep:], back))

    def address(self, found: re.Match, back: bool) -> str | None:
        parts = [int(x) for x in found[0].split(".")]
        if max(parts) > 255 or any(len(x) > 1 and x[0] == "0" for x in found[0].split(".")) or parts[0] in (0, 127):
            return None
        value = int.from_bytes(bytes(parts))
        while True:
            value = self.permutation("address", 2**32)(value, back)
            if value >> 24 not in (0, 127):
                return ".".join(map(str, value.to_bytes(4)))

    def day(self, found: re.Match, back: bool) -> str | None:
        iso, first, second = found[1], int(found[4] or 0), int(found[6] or 0)
        month_first = not iso and first <= 12 < second
        year, month, day = ((int(iso), int(found[2]), int(found[3])) if iso
                            else (int(found[7]), first, second) if month_first else (int(found[7]), second, first))
        try:
            value = date(year, month, day).toordinal() - _FIRST_DAY
        except ValueError:
            return None
        if not 0 <= value < _DAYS:
            return None
        widths = (0, 0) if iso else (len(found[4]), len(found[6]))
        plain = not iso and 1 in widths and "0" not in (found[4][0], found[6][0])  # no zeros before one-digit numbers
        while True:  # a date stays in its written form, and one with the month first can only be read so
            value = self.permutation("day", _DAYS)(value, back)
            new = date.fromordinal(value + _FIRST_DAY)
            parts = (new.month, new.day) if month_first else (new.day, new.month)
            if (not month_first or new.day > 12) and (1 not in widths or (min(parts) < 10 if plain else max(parts) < 10)):
                break
        if iso:
            return new.isoformat()
        return found[5].join([*(str(x) if plain else f"{x:0{w}d}" for x, w in zip(parts, widths, strict=True)), f"{new.year}"])

    def mail(self, found: re.Match, back: bool) -> str | None:
        name, _, host = found[0].partition("@")
        chars = "".join(c for c in name if c.isascii() and c.isalnum())
        return f"{_refill(name, _permute_chars(self.permutation, 'mail', chars, back))}@{host}" if chars else None

    def spans(self, text: str, back: bool = False) -> list[tuple[int, int, str, str]]:
        """``(start, end, kind, replacement)``, in order and without overlaps."""
        kinds = [("mail", MAIL, self.mail)] if "@" in text else []
        if re.search(r"\d", text, re.ASCII):
            kinds += [("iban", IBAN, self.iban), ("card", CARD, self.card), ("date", DATE, self.day), ("address", ADDRESS, self.address),
                      ("social", SOCIAL, self.social), ("phone", PHONE, self.phone)]
        taken: list[tuple[int, int, str, str]] = []
        for kind, pattern, replace in kinds:
            new = [(m.start(), m.end(), kind, out) for m in pattern.finditer(text) if (out := replace(m, back)) is not None]
            starts = [s[0] for s in taken]
            before = [bisect_left(starts, s[1]) for s in new]  # earlier kinds win where spans overlap
            taken = sorted(taken + [s for s, i in zip(new, before, strict=True) if not i or taken[i - 1][1] <= s[0]])
        return taken

    def replace(self, text: str, back: bool = False) -> tuple[str, list[str]]:
        """The text with pseudonyms (or, ``back``, without them) and the kinds replaced."""
        out, at, spans = [], 0, self.spans(text, back)
        for start, end, _, new in spans:
            out += (text[at:start], new)
            at = end
        return "".join([*out, text[at:]]), [s[2] for s in spans]


def pseudonymize(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text", back: bool = False) -> DataFrame:
    """Replace personal data in every text.

    Returns per row of ``docs`` its id, the text, ``n_private`` (how many values were
    replaced) and ``kinds`` (their kinds, sorted, without repeats).  Replaced are mail names, account numbers and
    card numbers with right check digits, social security numbers, phone numbers, network
    addresses and dates from 1900 to 2099; numbers that fail validation stay.  ``back``
    undoes it under the same key.  Null texts stay null; empty texts stay empty; repeated
    rows are treated alike; an empty table gives an empty result; other columns are not used.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = Pseudonyms(key)
        for batch in batches:
            done = [(None, []) if t is None else names.replace(t, back) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "text": [t for t, _ in done], "n_private": [len(k) for _, k in done],
                                "kinds": [",".join(sorted(set(k))) for _, k in done]})
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInPandas(run, f"id {rows.dtypes[0][1]}, text string, n_private long, kinds string")
    return out.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_private", "kinds")


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table with pseudonyms.

    The key is read from the session setting ``spark.foldwise.pseudonymKey``; without it a
    fresh key links values within this run only.
    """
    key = spark.conf.get(KEY_SETTING, None)
    return pseudonymize(read_table(spark, data_dir, "documents"), bytes.fromhex(key) if key else secrets.token_bytes(32))
