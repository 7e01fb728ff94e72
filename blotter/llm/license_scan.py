"""Licence notices in texts, found even when a few characters differ.

A notice of m characters that occurs with at most k edits still holds one of
its k+1 pieces unchanged (pigeonhole).  The pieces are searched as exact
strings, which is fast, and only around their hits does the ``regex``
library match the whole notice with bounded errors and report its span.

Texts are compared as word sequences: A-Z lower-cased, words made of
digits, letters and non-ASCII characters, everything between them one space.
"""

from __future__ import annotations

import re
from bisect import bisect
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.words import ALPHANUMERIC, LOWER, Block, find_words, text_blocks

# Phrases that name a licence by themselves, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices that are also recognised with edits, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc",
}
# One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 10
# Words that tell one licence from another, and the edits allowed in them.  A
# single edit turns a name of three letters into another word.
NAMES = {"mit": 0, "apache": 1, "lesser": 1, "mozilla": 1}

RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans array<struct<label:string,start:long,end:long,edits:int>>"
)


@dataclass
class Notice:
    label: str
    text: bytes
    edits: int
    pieces: list[tuple[int, bytes]]
    parts: list[bytes]
    pattern: regex.Pattern
    names: list[regex.Pattern]


def _compile_name(words: list[str], at: int) -> regex.Pattern:
    """The name at a place of a notice, alone or run together with a word beside it.

    Two letters that changed places count as one edit.
    """
    name, edits = words[at], NAMES[words[at]]
    swapped = [name[:i] + name[i + 1] + name[i] + name[i + 2 :] for i in range(len(name) - 1)] if edits else []
    before = "".join(f"|(?<={w})" for w in words[max(0, at - 1) : at])
    after = "".join(f"|(?={w})" for w in words[at + 1 : at + 2])
    forms = "|".join([f"(?:{name}){{e<={edits}}}", *swapped])
    return regex.compile(f"(?:(?<![^ ]){before})(?:{forms})(?:(?![^ ]){after})".encode())


def compile_notice(text: str, label: str) -> Notice:
    raw = text.encode()
    edits = len(raw) // CHARACTERS_PER_EDIT
    cuts = [len(raw) * i // (edits + 1) for i in range(edits + 2)]
    pieces = [(a, raw[a:b]) for a, b in zip(cuts, cuts[1:])]
    pattern = regex.compile(rb"(?b)(?:" + regex.escape(raw) + rb"){e<=%d}" % edits)
    parts = [raw[i : i + 4] for i in range(0, len(raw) - 3, 4)]
    words = text.split()
    names = [_compile_name(words, i) for i, word in enumerate(words) if word in NAMES]
    return Notice(label, raw, edits, pieces, parts, pattern, names)


def _may_hold(notice: Notice, window: bytes) -> bool:
    """An edit spoils one short part at most, so all but that many must be there."""
    return sum(part in window for part in notice.parts) >= len(notice.parts) - notice.edits


def _plain(block: Block) -> tuple[bytes, np.ndarray]:
    """The block's texts as words with single spaces, and where each begins."""
    inside = ALPHANUMERIC[block.data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]  # the first character after a word becomes the space
    first = block.bounds[:-1][block.bounds[:-1] < len(keep)]
    keep[first] = inside[first]
    places = np.concatenate([[0], np.cumsum(keep)])
    return np.where(inside, LOWER[block.data], 0x20)[keep].astype(np.uint8).tobytes(), places[block.bounds]


def _seed_automaton(notices: list[Notice]) -> ahocorasick.Automaton:
    """All pieces of all notices, each with the (notice, offset) places it has."""
    places: dict[str, list[tuple[int, int]]] = {}
    for k, notice in enumerate(notices):
        for offset, piece in notice.pieces:
            places.setdefault(piece.decode("latin-1"), []).append((k, offset))
    seeds = ahocorasick.Automaton()
    for piece, where in places.items():
        seeds.add_word(piece, (len(piece), where))
    seeds.make_automaton()
    return seeds


def _fuzzy_spans(plain: bytes, bounds: np.ndarray, notices: list[Notice], seeds) -> dict[int, dict]:
    """Per text: spans of notices, each with the fewest edits seen for it."""
    found: dict[int, dict] = {}
    windows_of: list[set] = [set() for _ in notices]
    for last, (size, places) in seeds.iter(plain.decode("latin-1")):
        at = last + 1 - size
        text = int(np.searchsorted(bounds, at, "right")) - 1
        for k, offset in places:
            start = max(int(bounds[text]), at - offset - notices[k].edits)
            end = min(int(bounds[text + 1]), at - offset + len(notices[k].text) + notices[k].edits)
            windows_of[k].add((text, start, end))
    for notice, windows in zip(notices, windows_of):
        matches = set()
        for text, start, end in windows:
            if _may_hold(notice, plain[start:end]):
                m = notice.pattern.search(plain, start, end)
                if m and all(name.search(m[0]) for name in notice.names):
                    matches.add((sum(m.fuzzy_counts), m.start(), m.end(), text))
        taken: list[tuple[int, int]] = []
        for edits, start, end, text in sorted(matches):  # of matches that overlap, the closest counts
            i = bisect(taken, (start, end))
            if (i and taken[i - 1][1] > start) or (i < len(taken) and taken[i][0] < end):
                continue
            taken.insert(i, (start, end))
            first = int(bounds[text])
            found.setdefault(text, {})[notice.label, start - first, end - first] = (edits, len(notice.text))
    return found


def scan_texts(column: pa.Array, phrases: dict[str, str], notices: list[Notice]) -> pa.Array:
    named = re.compile(rb"(?<![^ ])(?:" + b"|".join(re.escape(p.encode()) for p in phrases) + rb")(?![^ ])")
    known = [p.encode() for p in phrases]
    seeds = _seed_automaton(notices)
    rows = []
    for block in text_blocks(column):
        counts = find_words(block, ALPHANUMERIC).counts
        plain, bounds = _plain(block)
        fuzzy = _fuzzy_spans(plain, bounds, notices, seeds)
        for i in range(block.n):
            base, words = [], []
            text = plain[bounds[i] : bounds[i + 1]]
            if any(p in text for p in known):
                at = word = 0
                for m in named.finditer(text):
                    word += text.count(b" ", at, m.start())
                    at = m.start()
                    base.append(phrases[m[0].decode()])
                    words.append(word)
            spans = fuzzy.get(i, {})
            close = max((1 - edits / size for edits, size in spans.values()), default=0.0)
            rows.append({
                "n_words": int(counts[i]),
                "n_base": len(base),
                "first_word": words[0] if words else None,
                "last_word": words[-1] if words else None,
                "base_labels": ",".join(sorted(set(base))),
                "labels": ",".join(sorted({*base, *(s[0] for s in spans)})),
                "score": 1.0 if base else close,
                "spans": [{"label": l, "start": a, "end": b, "edits": e} for (l, a, b), (e, _) in sorted(spans.items())],
            })
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])
    return pa.array(rows, pa.struct([
        ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span)),
    ]))


def license_notices(text: Column, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> Column:
    """What licences a text names: a struct per text.

    ``n_base`` counts the places of ``phrases``; ``first_word`` and
    ``last_word`` are the word positions of the first and last of them (null
    if none).  ``spans`` are the ``notices`` found with bounded edits, in
    characters (UTF-8 bytes) of the text as plain words; ``labels`` joins the
    labels of both.  ``score`` is 1 for an exact phrase, else the share of
    unchanged characters of the closest notice, else 0.  A null text counts
    as empty: no words and no labels.
    """

    @F.arrow_udf(returnType=RESULT)
    def scan(column: pa.Array) -> pa.Array:
        return scan_texts(column, phrases, [compile_notice(t, label) for t, label in notices.items()])

    return scan(text)
