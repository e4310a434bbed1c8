"""A plain-Python statement of the scoring rules, used only to check the job."""

from __future__ import annotations

import math
import string

STEPS = (0.293, 0.2784, 0.2637)


def _isupper(tok: str) -> bool:
    return tok.upper() == tok and tok.lower() != tok


def score(text: str | None, lexicon: dict[str, tuple[float, str]]) -> float:
    if not text:
        return 0.0
    tokens = []
    for raw in text.split():
        if raw.lower() in lexicon:
            tokens.append(raw)
            continue
        stripped = raw.strip(string.punctuation)
        if len(stripped) >= 2:
            tokens.append(stripped)
    lows = [t.lower() for t in tokens]
    any_plain = any(not _isupper(t) for t in tokens)
    but = lows.index("but") if "but" in lows else None
    total = 0.0
    for i, tok in enumerate(tokens):
        entry = lexicon.get(lows[i])
        if entry is None or entry[1] != "word":
            continue
        v = entry[0]
        if _isupper(tok) and any_plain:
            v = v - 0.733 if v < 0 else v + 0.733
        for d in (1, 2, 3):
            if i - d < 0:
                break
            prev = lexicon.get(lows[i - d])
            kind = prev[1] if prev else None
            step = STEPS[d - 1]
            if kind == "booster":
                v = v - step if v < 0 else v + step
            elif kind == "dampener":
                v = v + step if v < 0 else v - step
            elif kind == "negator":
                v = v * -0.74
        if but is not None:
            if i < but:
                v *= 0.5
            elif i > but:
                v *= 1.5
        total += v
    if total != 0:
        bangs = min(text.count("!"), 4)
        qs = text.count("?")
        amp = bangs * 0.292 + (0.96 if qs > 3 else qs * 0.18 if qs > 1 else 0.0)
        total = total + amp if total > 0 else total - amp
    if total == 0:
        return 0.0
    return round(total / math.sqrt(total * total + 15), 4)
