"""A plain-Python statement of the tagging rules, used only to check the jobs."""

from __future__ import annotations

import re


def tickers(title: str | None, text: str | None, subreddit: str | None, pairs: list[tuple[str, str]]) -> list[str]:
    title, text, subreddit = title or "", text or "", subreddit or ""
    symbols = {t for _, t in pairs}
    found = set()
    for field in (title, text):
        for run in re.findall(r"\w+", field):
            if re.fullmatch(r"[A-Z]{1,4}", run) and run in symbols:
                found.add(run)
        for name, t in pairs:
            if re.search(r"(?<!\w)" + re.escape(name) + r"(?!\w)", field, re.IGNORECASE):
                found.add(t)
    for name, t in pairs:
        if name.lower() in subreddit.lower():
            found.add(t)
    return sorted(found)
