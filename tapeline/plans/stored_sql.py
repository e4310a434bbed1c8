"""Reference SQL (DuckDB dialect) for the jobs in ``plans.stored``.

Each constant states, in plain SQL over the raw tables, what the job of
the same name returns at the default ``as_of``; the tests run both and
compare.  Shared pieces (the table as of a time, the deduplicated tables)
are CTE fragments.
"""

AS_OF = "TIMESTAMPTZ '2026-03-10 00:00:00+00'"

LIVE_TRADES_CTE = f"""
live_trades AS (
  SELECT symbol, "timestamp", price, volume, conditions, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp"
      ORDER BY written_at DESC, price DESC, volume DESC NULLS LAST, conditions DESC NULLS LAST) AS rn
    FROM stored_trades WHERE written_at <= {AS_OF})
  WHERE rn = 1 AND written_at > {AS_OF} - INTERVAL 604800 SECOND)"""

LIVE_COMMENTS_CTE = f"""
live_comments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, created_utc, id ORDER BY written_at DESC) AS rn
    FROM stored_comments WHERE written_at <= {AS_OF})
  WHERE rn = 1 AND written_at > {AS_OF} - INTERVAL 604800 SECOND)"""

TRADES_CTE = """
trades AS (
  SELECT symbol, "timestamp", price, volume, conditions, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp"
      ORDER BY written_at DESC, price DESC, volume DESC NULLS LAST, conditions DESC NULLS LAST) AS rn
    FROM stored_trades)
  WHERE rn = 1)"""

COMMENTS_CTE = """
comments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, created_utc, id ORDER BY written_at DESC) AS rn
    FROM stored_comments)
  WHERE rn = 1)"""

LIVE_TRADES_SQL = f"WITH {LIVE_TRADES_CTE} SELECT * FROM live_trades"

LIVE_COMMENTS_SQL = f"WITH {LIVE_COMMENTS_CTE} SELECT * FROM live_comments"

LATEST_PRICE_SQL = f"""WITH {LIVE_TRADES_CTE}
SELECT symbol, arg_max(price, "timestamp") AS price, max("timestamp") AS "timestamp"
FROM live_trades GROUP BY symbol"""

LAST_TRADES_SQL = f"""WITH {LIVE_TRADES_CTE}
SELECT symbol, rank, "timestamp", price, volume FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS INTEGER) AS rank
  FROM live_trades) WHERE rank <= 2"""

PRICE_CHANGE_SQL = f"""WITH {LIVE_TRADES_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS rk FROM live_trades)
SELECT a.symbol, a."timestamp", a.price, b.price AS previous_price, a.price - b.price AS price_change
FROM ranked a LEFT JOIN ranked b ON a.symbol = b.symbol AND b.rk = 2
WHERE a.rk = 1"""

PRICE_SERIES_SQL = f"""WITH {LIVE_TRADES_CTE}
SELECT symbol, "timestamp", price FROM live_trades
WHERE "timestamp" >= {AS_OF} - INTERVAL 120 MINUTE AND "timestamp" <= {AS_OF}
ORDER BY symbol, "timestamp" """

VOLUME_SERIES_SQL = f"""WITH {LIVE_TRADES_CTE}
SELECT symbol, "timestamp", volume FROM live_trades
WHERE "timestamp" >= {AS_OF} - INTERVAL 120 MINUTE AND "timestamp" <= {AS_OF}
ORDER BY symbol, "timestamp" """

LATEST_SENTIMENT_SQL = f"""WITH {LIVE_COMMENTS_CTE}
SELECT ticker, created_utc, id, body_sentiment_score FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY created_utc DESC, id DESC) AS rk
  FROM live_comments) WHERE rk = 1"""

TRAILING_SENTIMENT_SQL = f"""WITH {LIVE_COMMENTS_CTE}
SELECT ticker,
  avg(body_sentiment_score) FILTER (WHERE created_utc > {AS_OF} - INTERVAL 30 MINUTE AND created_utc <= {AS_OF}) AS avg_30m,
  count(body_sentiment_score) FILTER (WHERE created_utc > {AS_OF} - INTERVAL 30 MINUTE AND created_utc <= {AS_OF}) AS n_30m,
  avg(body_sentiment_score) FILTER (WHERE created_utc > {AS_OF} - INTERVAL 60 MINUTE AND created_utc <= {AS_OF}) AS avg_60m,
  count(body_sentiment_score) FILTER (WHERE created_utc > {AS_OF} - INTERVAL 60 MINUTE AND created_utc <= {AS_OF}) AS n_60m,
  avg(body_sentiment_score) FILTER (WHERE created_utc > {AS_OF} - INTERVAL 120 MINUTE AND created_utc <= {AS_OF}) AS avg_120m,
  count(body_sentiment_score) FILTER (WHERE created_utc > {AS_OF} - INTERVAL 120 MINUTE AND created_utc <= {AS_OF}) AS n_120m,
  avg(body_sentiment_score) FILTER (WHERE created_utc > {AS_OF} - INTERVAL 480 MINUTE AND created_utc <= {AS_OF}) AS avg_480m,
  count(body_sentiment_score) FILTER (WHERE created_utc > {AS_OF} - INTERVAL 480 MINUTE AND created_utc <= {AS_OF}) AS n_480m
FROM live_comments GROUP BY ticker"""

COMMENT_COUNTS_SQL = f"""WITH {LIVE_COMMENTS_CTE}
SELECT ticker, count(*) AS cnt FROM live_comments GROUP BY ticker"""

SENTIMENT_SERIES_SQL = f"""WITH {LIVE_COMMENTS_CTE}
SELECT ticker, created_utc, id, body, body_sentiment_score, subreddit FROM live_comments
WHERE created_utc >= {AS_OF} - INTERVAL 180 MINUTE AND created_utc <= {AS_OF}
ORDER BY ticker, created_utc, id"""

STALE_SYMBOLS_SQL = f"""WITH {LIVE_TRADES_CTE},
newest AS (SELECT symbol, max("timestamp") AS last_trade FROM live_trades GROUP BY symbol)
SELECT t.ticker, n.last_trade,
  (epoch_us({AS_OF}) - epoch_us(n.last_trade)) / 60000000.0 AS minutes_since
FROM (SELECT DISTINCT ticker FROM ticker_names) t LEFT JOIN newest n ON n.symbol = t.ticker
WHERE n.last_trade IS NULL OR n.last_trade < {AS_OF} - INTERVAL 60 MINUTE"""

DASHBOARD_SNAPSHOT_SQL = f"""WITH {LIVE_TRADES_CTE}, {LIVE_COMMENTS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS rk FROM live_trades),
chg AS (SELECT a.symbol, a.price, a."timestamp" AS price_time, a.price - b.price AS price_change
        FROM ranked a LEFT JOIN ranked b ON a.symbol = b.symbol AND b.rk = 2 WHERE a.rk = 1),
lat AS (SELECT ticker, body_sentiment_score AS latest_score FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY created_utc DESC, id DESC) AS rk
        FROM live_comments) WHERE rk = 1),
tr AS (SELECT ticker,
  avg(body_sentiment_score) FILTER (WHERE created_utc > {AS_OF} - INTERVAL 30 MINUTE AND created_utc <= {AS_OF}) AS avg_30m,
  avg(body_sentiment_score) FILTER (WHERE created_utc > {AS_OF} - INTERVAL 60 MINUTE AND created_utc <= {AS_OF}) AS avg_60m,
  avg(body_sentiment_score) FILTER (WHERE created_utc > {AS_OF} - INTERVAL 120 MINUTE AND created_utc <= {AS_OF}) AS avg_120m,
  avg(body_sentiment_score) FILTER (WHERE created_utc > {AS_OF} - INTERVAL 480 MINUTE AND created_utc <= {AS_OF}) AS avg_480m,
  count(*) AS comment_rows
  FROM live_comments GROUP BY ticker)
SELECT t.ticker, chg.price, chg.price_time, chg.price_change, lat.latest_score,
  tr.avg_30m, tr.avg_60m, tr.avg_120m, tr.avg_480m, coalesce(tr.comment_rows, 0) AS comment_rows
FROM (SELECT DISTINCT ticker FROM ticker_names) t
LEFT JOIN chg ON chg.symbol = t.ticker
LEFT JOIN lat ON lat.ticker = t.ticker
LEFT JOIN tr ON tr.ticker = t.ticker"""

MINUTE_BARS_SQL = f"""WITH {TRADES_CTE}
SELECT symbol, date_trunc('minute', "timestamp") AS minute,
  arg_min(price, "timestamp") AS open, max(price) AS high, min(price) AS low,
  arg_max(price, "timestamp") AS close, sum(volume) AS volume,
  CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap,
  count(*) AS trades
FROM trades GROUP BY ALL"""

CLEAN_TRADES_SQL = f"""WITH {TRADES_CTE},
around AS (SELECT symbol, "timestamp", price, list(price) OVER (PARTITION BY symbol ORDER BY "timestamp"
           ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING EXCLUDE CURRENT ROW) AS near FROM trades),
middle AS (SELECT *, list_median(near) AS median_price FROM around),
spread AS (SELECT *, list_avg(list_transform(near, lambda x: abs(x - median_price))) AS deviation FROM middle)
SELECT symbol, "timestamp", price, median_price, deviation,
  price <= 0 OR coalesce(abs(price - median_price) > 5 * deviation + 0.000001, false) AS suspect
FROM spread"""

SLIDING_VWAP_SQL = f"""WITH {TRADES_CTE},
fan AS (SELECT t.*, date_trunc('minute', "timestamp") - INTERVAL (k) MINUTE AS window_start
        FROM trades t, range(0, 5) r(k))
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS trades,
  sum(volume) AS volume,
  CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap
FROM fan GROUP BY symbol, window_start"""

MOVING_AVERAGE_PRICE_SQL = f"""WITH {TRADES_CTE}
SELECT symbol, "timestamp", price, ma20, window_trades, price - ma20 AS deviation FROM (
  SELECT symbol, "timestamp", price,
    avg(price) OVER w AS ma20, CAST(count(*) OVER w AS INTEGER) AS window_trades
  FROM trades
  WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))"""

HOURLY_VOLATILITY_SQL = f"""WITH {TRADES_CTE},
r AS (SELECT symbol, "timestamp", price,
        lag(price) OVER (PARTITION BY symbol ORDER BY "timestamp") AS prev FROM trades)
SELECT symbol, date_trunc('hour', "timestamp") AS hour, count(*) AS returns,
  avg(ln(price / prev)) AS mean_return, stddev_samp(ln(price / prev)) AS volatility
FROM r WHERE price > 0 AND prev > 0 GROUP BY ALL"""

TRADE_GAPS_SQL = f"""WITH {TRADES_CTE},
r AS (SELECT symbol, "timestamp", price,
        lag("timestamp") OVER w AS prev_ts, lag(price) OVER w AS prev_price FROM trades
        WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp"))
SELECT symbol, prev_ts AS gap_start, "timestamp" AS gap_end,
  (epoch_us("timestamp") - epoch_us(prev_ts)) / 1000000.0 AS gap_seconds,
  prev_price AS price_before, price AS price_after
FROM r WHERE epoch_us("timestamp") - epoch_us(prev_ts) > 15 * 60 * 1000000"""

CONDITION_CODE_COUNTS_SQL = f"""WITH {TRADES_CTE},
codes AS (SELECT symbol, CASE WHEN conditions IS NULL OR len(conditions) = 0 THEN ['(none)']
                              ELSE list_distinct(conditions) || CASE WHEN list_contains(list_transform(conditions, lambda x: x IS NULL), true) THEN [NULL] ELSE [] END END AS c
          FROM trades)
SELECT symbol, u.condition, count(*) AS trades FROM codes, unnest(c) AS u(condition) GROUP BY ALL"""

DAILY_SYMBOL_SUMMARY_SQL = f"""WITH {TRADES_CTE}
SELECT symbol, day, trades, first_price, last_price, low, high, volume,
  CASE WHEN first_price <> 0 THEN (last_price - first_price) / first_price * 100 END AS pct_change
FROM (SELECT symbol, CAST("timestamp" AS DATE) AS day, count(*) AS trades,
        arg_min(price, "timestamp") AS first_price, arg_max(price, "timestamp") AS last_price,
        min(price) AS low, max(price) AS high, sum(volume) AS volume
      FROM trades GROUP BY ALL)"""

MENTION_ROLLUP_SQL = f"""WITH {COMMENTS_CTE}
SELECT CASE grouping(ticker, day, subreddit) WHEN 0 THEN 'ticker_day_subreddit' WHEN 1 THEN 'ticker_day'
         WHEN 3 THEN 'ticker' ELSE 'all' END AS level,
  ticker, day, subreddit, count(*) AS mentions, avg(body_sentiment_score) AS avg_sentiment
FROM (SELECT *, CAST(created_utc AS DATE) AS day FROM comments)
GROUP BY ROLLUP (ticker, day, subreddit)"""

TOP_TICKERS_PER_HOUR_SQL = f"""WITH {COMMENTS_CTE},
c AS (SELECT date_trunc('hour', created_utc) AS hour, ticker, count(*) AS mentions FROM comments GROUP BY ALL)
SELECT hour, rank, ticker, mentions FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY mentions DESC, ticker) AS INTEGER) AS rank FROM c)
WHERE rank <= 5"""

CO_MENTIONED_TICKERS_SQL = f"""WITH {COMMENTS_CTE},
pt AS (SELECT submissionid, t FROM (
         SELECT submissionid, unnest(list_append(coalesce(submission_tickers, []), ticker)) AS t
         FROM comments WHERE submissionid IS NOT NULL) WHERE t IS NOT NULL GROUP BY ALL),
pairs AS (SELECT a.submissionid, a.t AS ticker_a, b.t AS ticker_b FROM pt a JOIN pt b
          ON a.submissionid = b.submissionid AND a.t < b.t),
ids AS (SELECT DISTINCT submissionid, id FROM comments WHERE submissionid IS NOT NULL)
SELECT ticker_a, ticker_b, count(DISTINCT p.submissionid) AS posts, count(DISTINCT i.id) AS comments
FROM pairs p JOIN ids i ON i.submissionid = p.submissionid GROUP BY ALL"""

THREAD_ACTIVITY_SQL = f"""WITH {COMMENTS_CTE},
per_id AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY written_at DESC, ticker) AS rk
           FROM comments) WHERE rk = 1),
a AS (SELECT submissionid, arg_max(submissiontitle, id) AS title, count(DISTINCT id) AS comments,
        min(created_utc) AS first_comment, max(created_utc) AS last_comment,
        avg(body_sentiment_score) AS avg_sentiment
      FROM per_id WHERE submissionid IS NOT NULL GROUP BY submissionid),
t AS (SELECT submissionid, list_sort(list_distinct(list(ticker))) AS tickers
      FROM comments WHERE submissionid IS NOT NULL GROUP BY submissionid)
SELECT a.submissionid, title, comments, first_comment, last_comment, avg_sentiment, tickers
FROM a JOIN t USING (submissionid)"""

MENTION_SPIKES_SQL = f"""WITH {COMMENTS_CTE},
h AS (SELECT ticker, date_trunc('hour', created_utc) AS hour, count(*) AS mentions FROM comments GROUP BY ALL),
b AS (SELECT x.ticker, x.hour, x.mentions,
        coalesce((SELECT sum(y.mentions) FROM h y WHERE y.ticker = x.ticker
                  AND y.hour >= x.hour - INTERVAL 24 HOUR AND y.hour < x.hour), 0) / 24.0 AS baseline
      FROM h x)
SELECT ticker, hour, mentions, baseline, CASE WHEN baseline <> 0 THEN mentions / baseline END AS ratio
FROM b WHERE mentions >= 5 AND mentions >= 3 * baseline"""

SUBREDDIT_TICKER_SHARE_SQL = f"""WITH {COMMENTS_CTE},
c AS (SELECT lower(subreddit) AS community, ticker, count(*) AS mentions FROM comments
      WHERE subreddit IS NOT NULL GROUP BY ALL)
SELECT community, ticker, mentions, mentions / sum(mentions) OVER (PARTITION BY community) AS share FROM c"""

COMMENT_SCORE_LEADERS_SQL = f"""WITH {COMMENTS_CTE}
SELECT ticker, day, rank, id, score, body_sentiment_score FROM (
  SELECT *, CAST(created_utc AS DATE) AS day,
    CAST(row_number() OVER (PARTITION BY ticker, CAST(created_utc AS DATE) ORDER BY score DESC NULLS LAST, id) AS INTEGER) AS rank
  FROM comments) WHERE rank <= 3"""

SENTIMENT_EWMA_SQL = f"""WITH RECURSIVE {COMMENTS_CTE},
o AS (SELECT ticker, created_utc, id, body_sentiment_score AS s,
        row_number() OVER (PARTITION BY ticker ORDER BY created_utc, id) AS n FROM comments),
e AS (SELECT ticker, created_utc, id, s, n, s AS ewma FROM o WHERE n = 1
      UNION ALL
      SELECT o.ticker, o.created_utc, o.id, o.s, o.n,
        CASE WHEN o.s IS NULL THEN e.ewma WHEN e.ewma IS NULL THEN o.s ELSE 0.1 * o.s + 0.9 * e.ewma END
      FROM e JOIN o ON o.ticker = e.ticker AND o.n = e.n + 1)
SELECT ticker, created_utc, id, s AS body_sentiment_score, ewma FROM e"""

APPROX_DISTINCT_THREADS_SQL = f"""WITH {COMMENTS_CTE}
SELECT ticker, count(*) AS mentions, count(DISTINCT submissionid) AS approx_posts FROM comments GROUP BY ticker"""

APPROX_PRICE_QUANTILES_SQL = f"""WITH {TRADES_CTE}
SELECT symbol, count(*) AS trades,
  quantile_disc(price, 0.5) AS p50, quantile_disc(price, 0.9) AS p90, quantile_disc(price, 0.99) AS p99
FROM trades GROUP BY symbol"""
