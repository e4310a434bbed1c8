"""Reference SQL (DuckDB dialect) for jobs in ``plans.text``.

DuckDB's regular expressions have no look-around, so word boundaries are
written as "start or a non-word character" on each side -- an independent
statement of the same rule the Spark jobs implement with look-around.
"""

LATEST_POSTS_CTE = """
posts AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY polled_at DESC) AS rn FROM submission_feed)
  WHERE rn = 1)"""

_NAME_HIT = """regexp_matches(coalesce({text}, ''),
  '(^|[^\\p{{L}}\\p{{N}}_])' || regexp_escape(tn.name) || '($|[^\\p{{L}}\\p{{N}}_])', 'i')"""

SYMBOL_HITS_CTE = """
sym AS (
  SELECT DISTINCT p.id, tn.ticker FROM posts p,
    unnest(regexp_extract_all(coalesce(p.title, '') || ' ' || coalesce(p.selftext, ''), '[\\p{L}\\p{N}_]+')) AS u(tok)
  JOIN ticker_names tn ON tn.ticker = u.tok
  WHERE regexp_full_match(u.tok, '[A-Z]{1,4}'))"""

NAME_HITS_CTE = f"""
nam AS (
  SELECT DISTINCT p.id, tn.name, tn.ticker FROM posts p JOIN ticker_names tn
  ON {_NAME_HIT.format(text='p.title')} OR {_NAME_HIT.format(text='p.selftext')})"""

SUB_HITS_CTE = """
sub AS (
  SELECT DISTINCT p.id, tn.ticker FROM posts p JOIN ticker_names tn
  ON contains(lower(coalesce(p.subreddit, '')), lower(tn.name)))"""

LOAD_TICKER_DICTIONARY_SQL = "SELECT name, ticker FROM ticker_names"

MATCH_SYMBOLS_SQL = f"""WITH {LATEST_POSTS_CTE}, {SYMBOL_HITS_CTE}
SELECT id, list_sort(list(ticker)) AS symbols FROM sym GROUP BY id"""

MATCH_NAMES_SQL = f"""WITH {LATEST_POSTS_CTE}, {NAME_HITS_CTE}
SELECT id, name, ticker FROM nam"""

MATCH_SUBREDDIT_SQL = """
SELECT s.subreddit, tn.name, tn.ticker FROM
  (SELECT subreddit FROM submission_feed UNION SELECT subreddit FROM comment_feed) s
JOIN ticker_names tn ON contains(lower(s.subreddit), lower(tn.name))"""

EXTRACT_TICKERS_SQL = f"""WITH {LATEST_POSTS_CTE}, {SYMBOL_HITS_CTE}, {NAME_HITS_CTE}, {SUB_HITS_CTE},
allhits AS (SELECT id, ticker FROM sym UNION SELECT id, ticker FROM nam UNION SELECT id, ticker FROM sub)
SELECT p.id, coalesce((SELECT list_sort(list(DISTINCT a.ticker)) FROM allhits a WHERE a.id = p.id), []) AS tickers
FROM posts p"""

LATEST_SUBMISSION_SNAPSHOTS_SQL = f"""WITH {LATEST_POSTS_CTE},
stats AS (SELECT id, count(*) AS snapshots, min(polled_at) AS first_polled_at FROM submission_feed GROUP BY id)
SELECT p.*, s.snapshots, s.first_polled_at FROM posts p JOIN stats s USING (id)"""

ORPHAN_COMMENTS_SQL = """
SELECT id, arg_max(link_id, polled_at) AS link_id, arg_max(subreddit, polled_at) AS subreddit,
  arg_max(created_utc, polled_at) AS created_utc, count(*) AS snapshots
FROM comment_feed c
WHERE NOT EXISTS (SELECT 1 FROM submission_feed s WHERE 't3_' || s.id = c.link_id)
GROUP BY id"""

FEED_ENGAGEMENT_GROWTH_SQL = """
SELECT id, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
  arg_min(score, polled_at) AS score_first, arg_max(score, polled_at) AS score_last,
  arg_min(num_comments, polled_at) AS comments_first, arg_max(num_comments, polled_at) AS comments_last,
  (arg_max(score, polled_at) - arg_min(score, polled_at))
    / ((epoch_us(max(polled_at)) - epoch_us(min(polled_at))) / 3600000000.0) AS score_per_hour
FROM submission_feed GROUP BY id HAVING count(DISTINCT polled_at) >= 2"""

COMMENT_BURSTS_SQL = """
WITH c AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY polled_at DESC) AS rn FROM comment_feed) WHERE rn = 1),
t AS (SELECT link_id, id, make_timestamp(CAST(floor(created_utc * 1000000) AS BIGINT)) AS ts FROM c),
g AS (SELECT *, lag(ts) OVER (PARTITION BY link_id ORDER BY ts, id) AS prev FROM t),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY link_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT link_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS comments
FROM s GROUP BY link_id, sid"""
