"""Turning decoded or polled records into rows of the keyed tables.

Tag, drop untagged rows, score, then explode one row per ticker.  Every text
is tagged and scored once, however many rows repeat it.  Texts to score come
from the records, not from the tagged rows, so nothing is tagged twice.  Where
entries of the dictionary hold for a time, those at ``written_at`` count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapeline.operators import sentiment as S
from tapeline.operators import tickers as TK
from tapeline.operators.texts import attach_by_text, distinct_texts, with_text_key

SUBMISSION_COLUMNS = (
    "id",
    "ticker",
    "name",
    "title",
    "title_sentiment_score",
    "selftext",
    "selftext_sentiment_score",
    "subreddit",
    "upvote_ratio",
    "num_comments",
    "score",
    "created_utc",
    "submission_tickers",
    "written_at",
)

COMMENT_COLUMNS = (
    "id",
    "ticker",
    "body",
    "body_sentiment_score",
    "created_utc",
    "subreddit",
    "submissionid",
    "submissiontitle",
    "submissiontitle_sentiment_score",
    "submissionselftext",
    "submissionselftext_sentiment_score",
    "score",
    "submission_tickers",
    "written_at",
)

TRADE_COLUMNS = ("symbol", "timestamp", "price", "volume", "conditions", "written_at")


def enrich_submissions(
    records: DataFrame, tickers: DataFrame, lexicon: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Submission records to submissions-table rows, one per ticker.

    ``records`` has ``id, name, subreddit, title, selftext, upvote_ratio,
    num_comments, score, created_utc`` (timestamp) and ``written_at``;
    ``extra`` columns are carried through.
    """
    tagged = TK.keep_tagged(
        TK.extract_tickers(records, "title", "selftext", "subreddit", tickers, out="submission_tickers"), "submission_tickers"
    )
    tagged = TK.in_force(tagged, "submission_tickers", "written_at", tickers)
    scored = S.attach_scores(
        tagged, [("title", "title_sentiment_score"), ("selftext", "selftext_sentiment_score")], lexicon, records
    )
    return TK.explode_tickers(scored, "submission_tickers", "ticker").select(*SUBMISSION_COLUMNS, *extra)


def about_posts(posts: DataFrame, tickers: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Posts (``submissiontitle, submissionselftext, subreddit``) with their tickers and scores; those without a ticker go."""
    tagged = TK.extract_tickers(posts, "submissiontitle", "submissionselftext", "subreddit", tickers, "submission_tickers")
    texts = [("submissiontitle", "submissiontitle_sentiment_score"), ("submissionselftext", "submissionselftext_sentiment_score")]
    return S.attach_scores(TK.keep_tagged(tagged, "submission_tickers"), texts, lexicon, posts)


def comment_rows(comments: DataFrame, lexicon: DataFrame, extra: Sequence[str] = (), seen: DataFrame | None = None) -> DataFrame:
    """Comments that carry what ``about_posts`` says of their post as comments-table rows, one per ticker.

    ``seen`` may name a table that holds the same bodies and is cheaper to read.
    """
    scored = S.attach_scores(comments, [("body", "body_sentiment_score")], lexicon, seen)
    return TK.explode_tickers(scored, "submission_tickers", "ticker").select(*COMMENT_COLUMNS, *extra)


def enrich_comments(records: DataFrame, tickers: DataFrame, lexicon: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Comment records to comments-table rows, one per ticker.

    ``records`` has ``id, body, created_utc`` (timestamp), ``subreddit,
    submissionid, submissiontitle, submissionselftext, score`` and
    ``written_at``.  Tickers come from the parent's title and text and the
    comment's subreddit -- never from the body.  Each post is tagged and scored
    once, however many comments it has.  ``extra`` columns are carried through.
    """
    post = ["submissiontitle", "submissionselftext", "subreddit"]
    found = with_text_key(about_posts(distinct_texts(records, post).select(*post), tickers, lexicon), post)
    about = "struct(submission_tickers, submissiontitle_sentiment_score, submissionselftext_sentiment_score)"
    tagged = attach_by_text(records, post, found, about, "_post").where("_post IS NOT NULL").select("*", "_post.*").drop("_post")
    return comment_rows(TK.in_force(tagged, "submission_tickers", "written_at", tickers), lexicon, extra, records)
