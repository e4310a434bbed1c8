"""Lexicon sentiment scoring as a Spark job (the VADER method's rules).

Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text", ICWSM 2014.  The lexicon is a table
``token, valence, kind`` where kind is ``word``, ``booster``, ``dampener``
or ``negator``.

Plan: distinct texts are keyed by a 96-bit fingerprint; their tokens are
exploded with positions and joined to the lexicon; a window
over each text's tokens -- already partitioned by the fingerprint, so no
extra shuffle -- supplies the three preceding tokens; a grouped sum gives
the raw score, which punctuation emphasis and normalisation turn into the
compound score.  Scores are joined back to the rows that carry the texts.

Rules, per text:

* split on white space; a token whose lower case is not a lexicon token
  loses leading and trailing ASCII punctuation and is dropped when shorter
  than two characters; tokens are looked up in lower case;
* a ``word`` token's valence moves 0.733 away from zero when the token is
  all capitals and some other token is not;
* each booster (dampener) one, two or three tokens earlier moves the
  valence away from (toward) zero by 0.293, 0.2784 or 0.2637; each negator
  among them multiplies it by -0.74 -- applied nearest token first;
* with a ``but`` token, valences before the first one are halved and
  those after it multiplied by 1.5;
* a non-zero sum moves away from zero by 0.292 per ``!`` (at most four)
  and by 0.18 per ``?`` when there are two or three, 0.96 for more;
* ``compound = s / sqrt(s * s + 15)`` rounded to four decimals; 0 when s
  is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.text import WHITESPACE_RUN, edge_punctuation_pattern, sql_string
from tapeline.operators.texts import TEXT_KEY, attach_by_text, distinct_texts

# Constants of the method.
CAPS_BOOST = 0.733
#: Booster/dampener step by distance 1, 2, 3 (0.293 scaled by 1, 0.95, 0.9).
SCALAR_STEPS = (0.293, 0.2784, 0.2637)
NEGATION = -0.74
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAIM_STEP = 0.292
EXCLAIM_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MANY = 0.96
NORMALIZE_ALPHA = 15


def _lexicon_side(lexicon: DataFrame, prefix: str) -> DataFrame:
    return lexicon.select(
        F.lower("token").alias(f"{prefix}token"), F.col("valence").alias(f"{prefix}valence"), F.col("kind").alias(f"{prefix}kind")
    )


def _lit(x: float) -> str:
    return repr(float(x))


def _away_sql(v: str, step: float) -> str:
    return f"CASE WHEN {v} < 0 THEN {v} - {_lit(step)} ELSE {v} + {_lit(step)} END"


def _distinct(texts: DataFrame) -> DataFrame:
    return distinct_texts(texts.filter("text IS NOT NULL"), ["text"])


def _score(distinct: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``_h1, _h2, _len, compound`` for distinct texts with a lexicon word.

    A text with no lexicon word scores 0.0 and has no row here; callers
    left-join and fill in 0.0.  The punctuation counts ride along with the
    tokens, so the scores need no join back to the texts.
    """
    key = ", ".join(TEXT_KEY)
    bangs = f"least(length(text) - length(replace(text, '!', '')), {EXCLAIM_MAX})"
    qs = "(length(text) - length(replace(text, '?', '')))"
    split = sql_string(WHITESPACE_RUN)
    # Counts first, once per text; the explode then carries only small columns.
    counted = distinct.selectExpr(*TEXT_KEY, "text", f"{bangs} AS _bangs", f"{qs} AS _qs")
    raw = counted.selectExpr(
        *TEXT_KEY, "_bangs", "_qs", f"posexplode_outer(split(text, {split})) AS (pos, raw)"
    ).filter("length(raw) > 0")
    first = _lexicon_side(lexicon, "l1_")
    second = _lexicon_side(lexicon, "l2_")
    with_member = raw.join(first, F.expr("lower(raw) = l1_token"), "left")
    strip = sql_string(edge_punctuation_pattern())
    kept = with_member.selectExpr(
        *TEXT_KEY, "_bangs", "_qs", "pos", "l1_token", f"CASE WHEN l1_token IS NOT NULL THEN raw ELSE regexp_replace(raw, {strip}, '') END AS tok"
    ).filter("l1_token IS NOT NULL OR length(tok) >= 2")
    looked = kept.join(second, F.expr("lower(tok) = l2_token"), "left")
    w = f"PARTITION BY {key} ORDER BY pos"
    whole = f"PARTITION BY {key}"
    caps = "(upper(tok) = tok AND lower(tok) <> tok)"
    ctx = looked.selectExpr(
        *TEXT_KEY,
        "_bangs",
        "_qs",
        "pos",
        "l2_kind AS kind",
        "l2_valence AS valence",
        f"{caps} AS caps",
        f"max(CASE WHEN NOT {caps} THEN 1 ELSE 0 END) OVER ({whole}) AS any_plain",
        f"min(CASE WHEN lower(tok) = 'but' THEN pos END) OVER ({whole}) AS but_pos",
        *[f"lag(l2_kind, {d}) OVER ({w}) AS k{d}" for d in (1, 2, 3)],
    )
    # Each rule step reads the previous value once (lateral column aliases
    # v0 .. v3 in one projection).
    exprs = [f"CASE WHEN caps AND any_plain = 1 THEN {_away_sql('valence', CAPS_BOOST)} ELSE valence END AS v0"]
    for d, step in zip((1, 2, 3), SCALAR_STEPS):
        k, v = f"k{d}", f"v{d - 1}"
        toward = f"CASE WHEN {v} < 0 THEN {v} + {_lit(step)} ELSE {v} - {_lit(step)} END"
        exprs.append(
            f"CASE WHEN {k} = 'booster' THEN {_away_sql(v, step)} WHEN {k} = 'dampener' THEN {toward} "
            f"WHEN {k} = 'negator' THEN {v} * {_lit(NEGATION)} ELSE {v} END AS v{d}"
        )
    steps = ctx.selectExpr(*TEXT_KEY, "_bangs", "_qs", "pos", "kind", "but_pos", "k1", "k2", "k3", *exprs).withColumnRenamed(
        "v3", "v"
    )
    factor = (
        f"CASE WHEN but_pos IS NULL THEN 1.0 WHEN pos < but_pos THEN {_lit(BUT_BEFORE)} "
        f"WHEN pos > but_pos THEN {_lit(BUT_AFTER)} ELSE 1.0 END"
    )
    sums = steps.filter("kind = 'word'").groupBy(*TEXT_KEY).agg(
        F.expr(f"sum(v * {factor})").alias("s"), F.max("_bangs").alias("_bangs"), F.max("_qs").alias("_qs")
    )
    emph = (
        f"(_bangs * {_lit(EXCLAIM_STEP)} + CASE WHEN _qs > 3 THEN {_lit(QUESTION_MANY)} "
        f"WHEN _qs > 1 THEN _qs * {_lit(QUESTION_STEP)} ELSE 0.0 END)"
    )
    s2 = f"(CASE WHEN s > 0 THEN s + {emph} WHEN s < 0 THEN s - {emph} ELSE s END)"
    compound = f"CASE WHEN {s2} = 0 THEN 0.0 ELSE bround({s2} / sqrt({s2} * {s2} + {NORMALIZE_ALPHA}), 4) END"
    return sums.selectExpr(*TEXT_KEY, f"CAST({compound} AS double) AS compound")


def score_texts(df: DataFrame, col: str, lexicon: DataFrame) -> DataFrame:
    """``<col>, compound`` for every distinct non-null value of ``col``.

    The scores and the distinct texts share their partitioning (by the
    fingerprint), so joining them needs no further shuffle.
    """
    distinct = _distinct(df.select(F.col(col).alias("text")))
    scored = distinct.join(_score(distinct, lexicon), TEXT_KEY, "left")
    return scored.select(F.col("text").alias(col), F.coalesce("compound", F.lit(0.0)).alias("compound"))


def attach_scores(
    df: DataFrame, cols: Sequence[tuple[str, str]], lexicon: DataFrame, seen: DataFrame | None = None
) -> DataFrame:
    """Add a score column for each (text column, score column) pair.

    All columns' texts are scored once as one distinct set, so a parent
    title repeated under thousands of comments is scored once.  Null or
    empty text scores 0.0.  ``seen`` may name a table that holds the same
    texts and is cheaper to read than ``df``.
    """
    texts = (df if seen is None else seen).select(F.explode(F.array(*[c for c, _ in cols])).alias("text"))
    scores = _score(_distinct(texts), lexicon)
    for c, name in cols:
        df = attach_by_text(df, [c], scores, "compound", name)
    return df.fillna(0.0, [name for _, name in cols])
