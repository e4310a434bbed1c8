"""License notices in texts: exact phrases and fuzzy search for short notices.

A notice may differ from its wording by a few characters.  Cut into one piece
more than the edits allowed, at least one piece must stand in the text as it
is.  So the pieces are looked up exactly, and only around those does the regex
library compare the whole notice with a bound on errors.

Short words that tell one license from another are not open to edits, and
where a notice is the beginning of a longer one, only the longer one counts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.rows import fields, with_results
from tapeline.llm.words import PLAIN, Words, hashed, words_of
from tapeline.sources.tables import read_table

#: Phrases that label a text wherever their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices, as lower-case words, and their labels.
NOTICES = {
    "licensed under the apache license version 2": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under the gnu general public license": "gpl",
    "subject to the terms of the mozilla public license": "mpl",
    "released under the bsd license": "bsd",
    "released under the gpl license": "gpl",
    "dedicated to the public domain": "public-domain",
}

#: Terms of Creative Commons licenses, in short and in full.
TERMS = {"": "", " nc": " noncommercial", " sa": " sharealike", " nd": " noderivatives", " nc sa": " noncommercial sharealike", " nc nd": " noncommercial noderivatives"}
for _short, _full in TERMS.items():
    NOTICES[f"licensed under cc by{_short}"] = NOTICES[f"licensed under a creative commons attribution{_full}"] = "cc-by" + _short.replace(" ", "-")

#: Words that tell licenses apart and are short enough for edits to turn one into another.
NAMES = frozenset("apache 2 mit bsd gnu gpl mozilla cc by nc sa nd domain".split())

#: Characters of a notice for each edit allowed.
CHARS_PER_EDIT = 10

FOUND = "n_words long, places array<struct<label:string,first:long,last:long,errors:long>>"
_PLACES = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("errors", pa.int64())]))


def seeds(notice: str, edits: int) -> list[tuple[int, str]]:
    """The notice cut into ``edits + 1`` pieces, each with its position."""
    at = [round(i * len(notice) / (edits + 1)) for i in range(edits + 2)]
    return [(lo, notice[lo:hi]) for lo, hi in zip(at, at[1:])]


def pattern_of(notice: str, edits: int, names: frozenset[str]) -> regex.Pattern:
    """Finds the notice with up to ``edits`` edits in each run of words between names."""
    parts = regex.split(r"\b(%s)\b" % "|".join(map(regex.escape, sorted(names))), notice) if names else [notice]
    wording = [regex.escape(x, literal_spaces=True) for x in parts]
    # A lone space between names has nothing to edit.
    found = [rf"\b{x}\b" if i % 2 else x if x in ("", " ") else f"(?:{x}){{e<={edits}}}" for i, x in enumerate(wording)]
    return regex.compile(("(?b)" + "".join(found)).encode())


class Notices:
    """Seeds of all notices and the patterns that check what they find.

    ``names`` are words that must stand in a text as they are in the notice.
    """

    def __init__(self, notices: dict[str, str], names: frozenset[str] = frozenset()):
        self.notices = []
        for text, label in notices.items():
            edits = len(text) // CHARS_PER_EDIT
            self.notices.append((label, pattern_of(text, edits, names), len(text), edits, text.split()[-1] in names))
        self.longer = [[j for j, x in enumerate(notices) if x.startswith(text + " ")] for text in notices]
        self.seeds: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for i, text in enumerate(notices):
            for at, seed in seeds(text, self.notices[i][3]):
                self.seeds[seed.encode()].append((i, at))

    def find(self, text: bytes) -> Iterator[tuple[str, int, int, int]]:
        """Label, first byte, byte after the last and errors of each notice found.

        ``text`` is words joined by spaces, each text closed by a line end.
        """
        hits = list(self._hits(text))
        places: dict[int, tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))
        for i, lo, hi, _ in hits:
            places[i][0].append(lo)
            places[i][1].append(hi)
        for i, lo, hi, errors in hits:
            before = [(places[j][1], bisect_left(places[j][0], hi)) for j in self.longer[i] if j in places]
            if not any(at and ends[at - 1] > lo for ends, at in before):
                yield self.notices[i][0], lo, hi, errors

    def _hits(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """The same for each notice by itself, with its number for the label."""
        done: dict[int, int] = defaultdict(int)
        found = []
        for seed, uses in self.seeds.items():
            at = text.find(seed)
            while at >= 0:
                found += [(at - shift, i) for i, shift in uses]
                at = text.find(seed, at + 1)
        for at, i in sorted(found):
            _, pattern, length, edits, named = self.notices[i]
            lo, hi = max(0, at - edits, done[i]), at + length + edits
            if hi <= lo:
                continue
            lo = max(lo, text.rfind(b"\n", lo, max(at + length // 2, 0)) + 1)
            m = pattern.search(text[lo:hi].split(b"\n")[0])
            if m and sum(m.fuzzy_counts) <= edits and not (named and text[lo + m.end() : lo + m.end() + 1].isalnum()):
                done[i] = lo + m.end()
                yield i, lo + m.start(), lo + m.end(), sum(m.fuzzy_counts)


def spaced(w: Words) -> tuple[bytes, np.ndarray]:
    """All words, a space after each and a line end after each text's last; where they start."""
    size = w.end - w.start
    start = np.cumsum(size + 1) - size - 1
    out = np.full(int(start[-1] + size[-1] + 1) if len(size) else 0, 32, np.uint8)
    out[np.arange(int(size.sum())) + np.repeat(np.arange(len(size)), size)] = w.data[PLAIN[w.data]]
    last = w.first[1:][np.diff(w.first) > 0] - 1
    out[start[last] + size[last]] = 10
    return out.tobytes(), start


def find_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, names: frozenset[str] = NAMES) -> DataFrame:
    """Every row of ``docs`` (as struct ``row``) with the places of license texts.

    A place has its label, first and last word (from 0) and number of edits,
    which is null for an exact phrase.  Null and empty texts have no words.
    Every text is searched whole, repeated rows each for itself.
    """
    exact = [(label, [hashed(x.encode()) for x in phrase.split()], phrase.encode()) for phrase, label in phrases.items()]

    def start():
        fuzzy = Notices(notices, names)

        def work(texts: pa.Array) -> list[pa.Array]:
            counts, places = [], []
            for w in words_of(texts, PLAIN):
                here: list[list[dict]] = [[] for _ in range(len(w.first) - 1)]

                def add(label: str, lo: int, hi: int, errors: int | None) -> None:
                    row = int(np.searchsorted(w.first, lo, side="right")) - 1
                    if hi < w.first[row + 1]:
                        here[row].append({"label": label, "first": lo - int(w.first[row]), "last": hi - int(w.first[row]), "errors": errors})

                for label, words, phrase in exact:
                    at = np.flatnonzero(w.hash[: max(0, len(w.hash) - len(words) + 1)] == words[0])
                    for i in at[w.hash[at + len(words) - 1] == words[-1]].tolist():
                        if w.text(i, i + len(words)) == phrase:
                            add(label, i, i + len(words) - 1, None)
                joined, begin = spaced(w)
                for label, lo, hi, errors in fuzzy.find(joined):
                    first, last = (int(np.searchsorted(begin, x, side="right")) - 1 for x in (lo, hi - 1))
                    add(label, first, last, errors)
                counts.append(np.diff(w.first))
                places += here
            return [pa.array(np.concatenate(counts), pa.int64()), pa.array(places, _PLACES)]

        return work

    return with_results(docs, [text], fields(FOUND), start)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: license phrases, where they stand, and all license labels.

    ``score`` is 1 for an exact phrase; otherwise a notice found with few
    edits comes near 1, one at the bound of its edits near 0.9, none is 0.
    """
    found = find_licenses(read_table(spark, folder, "documents"))
    base = F.filter("places", lambda p: p["errors"].isNull())
    first = F.transform(base, lambda p: p["first"])
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    scores = F.transform("places", lambda p: F.lit(1.0) - F.coalesce(p["errors"], F.lit(0)) * (1 / 50))
    return found.select(
        "row.doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"), "places",
    )
