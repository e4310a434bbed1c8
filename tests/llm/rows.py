"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random
import re

WORDS = [a + b for a in "ba de fi go lu mé ño ße".split() for b in "ra sten ti von kel".split()] + ["the", "of", "la"]
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")

#: Names that operators use for their own results.
CLASHING = "doc_id long, text string, row string, spans string, id long, n_words string, signature string, key string"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ".", ",", ".\n"]) for _ in range(words))


def odd_texts() -> list[str | None]:
    long = prose(1, 30_000)
    base = prose(2, 120)
    near = base.split(" ")
    near[60] = "changed"
    return [None, "", " \n\t", "One", "ONE", "É x\x00y a\x00b \x1f", base, base, " ".join(near), base.upper(), long, long + " end", "!!! ???", prose(3, 9), prose(4, 10), prose(5, 4096)]


def table(spark, texts: list[str | None]):
    """Documents with columns whose names operators use too."""
    return spark.createDataFrame([(i, t, "r", "s", -i, "n", "g", "k") for i, t in enumerate(texts)], CLASHING)
