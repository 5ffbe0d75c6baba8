"""Suffix arrays, and the fixed-size strings that occur more than once in a set of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Ends each text; no UTF-8 text holds this byte.
END = b"\xff"
_SMALL = np.zeros(256, bool)
_SMALL[ord("a") : ord("z") + 1] = True


def sort_suffixes(symbols: Sequence[int]) -> list[int]:
    """Start of each suffix in ascending order, in linear time and without recursion.

    ``symbols`` are small integers from 0 up; the last must be 0 and occur only there.  First,
    suffixes are grouped by their longest prefix that is a Lyndon word: groups are taken from
    the highest down, and each suffix of a group points to the nearest one before it in a
    lower group, whose prefix it prolongs.  Prolonged suffixes leave their group for one just
    above it, higher the more suffixes point to them.  Then the order inside the groups
    follows in one pass: each suffix read from the finished part of the array puts those that
    end in front of it at the next place of their groups.
    """
    n, top = len(symbols), max(symbols) + 1
    group, members = list(symbols), [[] for _ in range(top)]
    for i, s in enumerate(symbols):
        members[s].append(i)
    below, above = list(range(-1, top - 1)), list(range(1, top + 1))
    below.append(top - 1)  # the place above the highest group
    above.append(-1)
    members.append([])
    done, left, smaller = bytearray(n), list(range(-1, n - 1)), [-1] * n
    descending, g = [], top - 1
    while g >= 0:
        mine = members[g] = [i for i in members[g] if group[i] == g]
        descending.append(g)
        for i in mine:
            done[i] = 1
        hits: dict[int, int] = {}
        for i in mine:
            j = i - 1
            while j >= 0 and done[j]:
                j = left[j]
            k = i - 1
            while k > j:  # later searches jump straight to j
                left[k], k = j, left[k]
            smaller[i] = j
            if j >= 0:
                hits[j] = hits.get(j, 0) + 1
        levels: dict[int, list[int]] = {}
        for j, times in hits.items():
            levels.setdefault(times, []).append(j)
        for times in sorted(levels, reverse=True):
            split: dict[int, int] = {}
            for j in levels[times]:
                old = group[j]
                new = split.get(old)
                if new is None:
                    new = split[old] = len(members)
                    members.append([])
                    over = above[old]
                    below.append(old)
                    above.append(over)
                    below[over] = above[old] = new
                members[new].append(j)
                group[j] = new
        g = below[g]

    place, at = [0] * len(members), 0
    for g in reversed(descending):
        place[g] = at
        at += len(members[g])
    out, put = [n - 1] * n, bytearray(n)
    put[n - 1] = 1
    for r in range(n):
        j = out[r] - 1
        while j >= 0 and not put[j]:
            g = group[j]
            out[place[g]] = j
            place[g] += 1
            put[j] = 1
            j = smaller[j]
    return out


def _common(text: bytes, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Equal bytes of ``text`` from each place in ``a`` and in ``b``, up to ``most``."""
    lanes = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))  # the eight bytes at each place
    common, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    for step in range(0, most, 8):
        differ = lanes[a[open_] + step] ^ lanes[b[open_] + step]
        ends = differ != 0
        low = differ[ends] & (~differ[ends] + np.uint64(1))
        common[open_[ends]] = step + np.log2(low.astype(np.float64)).astype(np.int64) // 8
        open_ = open_[~ends]
    common[open_] = most
    return np.minimum(common, most)


def repeated_strings(texts: Sequence[bytes], copies: Sequence[int], size: int) -> list[list[tuple[int, int]]]:
    """Where strings of ``size`` bytes start that occur more than once in ``texts``.

    A text counts ``copies`` times.  Returns ranges ``(first, last + 1)`` of starts for each.

    The suffix array is one over words: each symbol is a run of small letters with the byte
    that ends it, numbered in byte order, which sorts suffixes as their bytes do.  Equal strings
    that begin at a word are neighbours in it.  All are found from the first word that begins
    after their start: equal from there on, and equal before it.
    """
    text = b"".join(t + END for t in texts)
    raw = np.frombuffer(text, np.uint8)
    cuts = np.concatenate([[0], np.flatnonzero(~_SMALL[raw]) + 1])
    if np.diff(cuts).max() > size:  # a string may hold no end of a word
        cuts = np.arange(len(raw) + 1)
    ends = cuts.tolist()
    words = [text[a:b] for a, b in zip(ends, ends[1:])]
    rank = {w: i + 1 for i, w in enumerate(sorted(set(words)))}
    order = np.array(sort_suffixes([*map(rank.__getitem__, words), 0])[1:])  # without the empty suffix
    starts = cuts[order]
    common = np.concatenate([[0], _common(text + bytes(size + 8), starts[:-1], starts[1:], size)])

    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.concatenate([[0], np.cumsum(lengths + 1)])
    owner = np.repeat(np.arange(len(texts)), lengths + 1)
    fits = np.arange(len(raw)) + size <= (begin[1:] - 1)[owner]
    weight = np.minimum(np.asarray(copies, np.int64), 2)[owner]
    repeated = np.zeros(len(raw), bool)
    room = np.concatenate([[0], np.diff(cuts)])[order]  # length of the word before
    before, alive = np.zeros(len(order), np.uint64), np.arange(len(order))
    for at in range(1, size + 1):
        alive = alive[room[alive] >= at]
        if not len(alive):
            break
        before[alive] = (before[alive] + raw[starts[alive] - at] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        same = np.cumsum(common < size - at)[alive].astype(np.uint64)
        where = starts[alive] - at
        good = fits[where]
        key = (before[alive] ^ (same * np.uint64(0x9E3779B97F4A7C15)))[good]
        _, which = np.unique(key, return_inverse=True)
        repeated[where[good]] = np.bincount(which, weight[where[good]])[which] > 1
    out = []
    for a, n in zip(begin.tolist(), lengths.tolist()):
        edges = np.flatnonzero(np.diff(repeated[a : a + n], prepend=False, append=False))
        out.append(list(zip(edges[::2].tolist(), edges[1::2].tolist())))
    return out
