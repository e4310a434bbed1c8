"""Text patterns shared by the tagging and scoring jobs (Java regex syntax)."""

from __future__ import annotations

#: A "word character" for boundaries: any Unicode letter, any Unicode
#: number (so superscript digits count) or the underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"

#: Maximal runs of word characters (used to find symbols and candidate names).
WORD_RUN = WORD_CHAR + "+"

#: White space as ``str.split()`` understands it: Unicode white space
#: (including no-break spaces) and the ASCII information separators.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"

#: ASCII punctuation stripped from the edges of tokens before lookup.
EDGE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def edge_punctuation_pattern() -> str:
    """Leading or trailing runs of ASCII punctuation."""
    cls = "[" + "".join("\\" + c if c in "\\[]^-" else c for c in EDGE_PUNCTUATION) + "]"
    return "^" + cls + "+|" + cls + "+$"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
