"""Tagging posts with the dictionary tickers they are about.

A post is about a ticker when

1. its symbol appears in the title or text as a whole token of one to four
   capitals (``$ORVN``, ``(ORVN)`` and ``ORVN's`` count; ``orvn``,
   ``ORVN2`` and ``éORVN`` do not),
2. a company name appears in the title or text as a whole word, ignoring
   case (searched in each field separately), or
3. a company name appears anywhere inside the subreddit name, ignoring case.

The dictionary is joined in, whatever its size.  Every distinct text is cut
once into its words; those that are a symbol, or begin a name, find their
dictionary entries by an equi-join, and only these names are then looked for
in the text itself.  Subreddits find names by the names' first letters.

Entries of a dictionary with changes hold for a time (see ``dictionary``).  Then
texts are still cut once, and ``in_force`` picks each row's tickers by its time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.text import WORD_CHAR, WORD_RUN
from tapeline.operators.dictionary import holds, period_of
from tapeline.operators.texts import TEXT_KEY, attach_by_text, distinct_texts

#: Letters by which a subreddit finds the names it may contain.
SUBREDDIT_SEED = 3


def _folded(text: Column) -> Column:
    """``text`` in one case, so that all forms of a letter are equal."""
    one_form = F.translate(text, "İẞ", "iß")
    return F.translate(F.lower(F.upper(one_form)), "ς", "σ")


def _whole_word(name: Column) -> Column:
    """Pattern for ``name``, taken literally, as a whole word in any case."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(F.lit(f"(?iu)(?<!{WORD_CHAR})"), quoted, F.lit(f"(?!{WORD_CHAR})"))


def _entries(tickers: DataFrame) -> DataFrame:
    """Symbols, and names under their first word: ``word, name, ticker, pattern``.

    Symbols have neither name nor pattern.  They are in capitals and names'
    first words are not, so neither is taken for the other.
    """
    period = period_of(tickers)
    symbols = tickers.filter(F.col("ticker").rlike("^[A-Z]{1,4}$")).select(
        F.col("ticker").alias("word"), F.lit(None).cast("string").alias("name"), "ticker", F.lit(None).cast("string").alias("pattern"), *period
    )
    names = tickers.filter(F.length("name") > 0).select(
        _folded(F.regexp_extract("name", WORD_RUN, 0)).alias("word"), "name", "ticker", _whole_word(F.col("name")).alias("pattern"), *period
    )
    return symbols.distinct().unionByName(names)


def _with_found(df: DataFrame, cols: Sequence[str], tickers: DataFrame, seen: DataFrame) -> DataFrame:
    """Add ``_found``: the (name, ticker, pattern) entries in any of ``cols``, each searched on its own."""
    texts = distinct_texts(seen, cols)
    # Cut once; symbols are compared as written, names in one case.
    cut = texts.select(*TEXT_KEY, F.regexp_extract_all(F.concat_ws("\n", *cols), F.lit(WORD_RUN), F.lit(0)).alias("_words"))
    folded = F.split(_folded(F.array_join("_words", " ")), " ")
    nothing = F.array(F.lit(""))  # for names without any letter or digit
    candidates = (
        # Never empty; an outer explode spares a filter that would cut the words again.
        cut.select(*TEXT_KEY, F.explode_outer(F.array_distinct(F.concat(nothing, "_words", folded))).alias("word"))
        .join(_entries(tickers), "word")
        .groupBy(*TEXT_KEY)
        .agg(F.collect_set(F.struct("name", "ticker", "pattern", *period_of(tickers))).alias("candidates"))
    )

    def present(entry: Column) -> Column:
        held = entry["pattern"].isNull()
        for col in cols:
            held = held | F.coalesce(F.regexp_like(F.col(col), entry["pattern"]), F.lit(False))
        return held

    found = texts.join(candidates, TEXT_KEY).select(*TEXT_KEY, F.filter("candidates", present).alias("found"))
    return attach_by_text(df, cols, found, "found", "_found")


def extract_tickers(
    df: DataFrame, title: str, text: str, subreddit: str, tickers: DataFrame, out: str = "tickers",
) -> DataFrame:
    """Add ``out``: the sorted ticker array of each row (empty when none).

    Null title, text or subreddit count as empty.  If entries hold for a time,
    the array has structs of ticker and period, for ``in_force``.
    """
    period = period_of(tickers)
    kind = f"struct<ticker:string,{','.join(f'{c}:timestamp' for c in period)}>" if period else "string"
    inside = (
        match_subreddit(df.select(subreddit).distinct(), subreddit, tickers)
        .groupBy(F.col("subreddit").alias("_subreddit"))
        .agg(F.collect_set(F.struct("ticker", *period) if period else "ticker").alias("_inside"))
    )
    found = _with_found(df, [title, text], tickers, df)
    both = found.join(inside, found[subreddit] == inside["_subreddit"], "left")
    nothing = F.array().cast(f"array<{kind}>")

    def tag(entry: Column) -> Column:
        return F.struct(*[entry[c].alias(c) for c in ("ticker", *period)]) if period else entry["ticker"]

    tags = F.concat(F.coalesce(F.transform("_found", tag), nothing), F.coalesce("_inside", nothing))
    return both.select(*[found[c] for c in df.columns if c != out], F.array_sort(F.array_distinct(tags)).alias(out))


def match_symbols(df: DataFrame, key: str, cols: Sequence[str], tickers: DataFrame) -> DataFrame:
    """``key, symbols`` for rows with at least one symbol match in ``cols``."""
    symbols = F.transform(F.filter("_found", lambda f: f["name"].isNull()), lambda f: f["ticker"])
    found = _with_found(df.select(key, *cols), cols, tickers, df)
    return found.select(key, F.array_sort(symbols).alias("symbols")).filter(F.size("symbols") > 0)


def match_names(df: DataFrame, key: str, cols: Sequence[str], tickers: DataFrame) -> DataFrame:
    """``key, name, ticker`` per dictionary name found in any of ``cols``.

    Each column is searched on its own, so a name never spans two fields.
    """
    found = _with_found(df.select(key, *cols), cols, tickers, df)
    return found.select(key, F.explode("_found").alias("f")).select(key, "f.name", "f.ticker").filter("name IS NOT NULL")


def match_subreddit(subreddits: DataFrame, col: str, tickers: DataFrame) -> DataFrame:
    """``subreddit, name, ticker`` for names contained in a subreddit name.

    A name's first letters stand somewhere in every subreddit that holds it.
    """
    pieces = F.array_distinct(
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.length("_lower")),
                lambda start: F.transform(
                    F.sequence(F.lit(1), F.lit(SUBREDDIT_SEED)), lambda n: F.substring(F.col("_lower"), start, n)
                ),
            )
        )
    )
    subs = subreddits.select(F.col(col).alias("subreddit"), F.lower(col).alias("_lower")).filter(F.length("_lower") > 0)
    names = tickers.filter(F.length("name") > 0).select("name", "ticker", F.lower("name").alias("_name"), *period_of(tickers))
    return (
        subs.withColumn("_seed", F.explode_outer(pieces))
        .join(names.withColumn("_seed", F.substring("_name", 1, SUBREDDIT_SEED)), "_seed")
        .filter(F.contains("_lower", "_name"))
        .select("subreddit", "name", "ticker", *period_of(tickers))
    )


def in_force(df: DataFrame, col: str, at: str, tickers: DataFrame) -> DataFrame:
    """Rows of ``extract_tickers`` with the tickers that ``tickers`` has at the time ``at``; those without any go."""
    if not period_of(tickers):
        return df
    held = F.transform(F.filter(col, lambda entry: holds(entry, F.col(at))), lambda entry: entry["ticker"])
    return keep_tagged(df.withColumn(col, F.array_sort(F.array_distinct(held))), col)


def keep_tagged(df: DataFrame, col: str = "tickers") -> DataFrame:
    """Drop rows tagged with no ticker."""
    return df.filter(F.size(col) > 0)


def explode_tickers(df: DataFrame, col: str = "tickers", out: str = "ticker") -> DataFrame:
    """One row per ticker of ``col``; the array column stays."""
    return df.select("*", F.explode(col).alias(out))
