"""Reference SQL (DuckDB dialect) for jobs in ``plans.cross``.

DuckDB's ASOF JOIN states the last-trade-at-or-before lookup directly.
"""

from tapeline.plans.stored_sql import COMMENTS_CTE, TRADES_CTE

SENTIMENT_AT_TRADE_PRICE_SQL = f"""WITH {COMMENTS_CTE}, {TRADES_CTE},
a AS (SELECT c.ticker, c.created_utc, c.id, c.body_sentiment_score, t.price AS price_at, t."timestamp" AS trade_time
      FROM comments c ASOF LEFT JOIN trades t ON t.symbol = c.ticker AND t."timestamp" <= c.created_utc),
b AS (SELECT c.ticker, c.created_utc, c.id, t.price AS price_30m
      FROM comments c ASOF LEFT JOIN trades t
      ON t.symbol = c.ticker AND t."timestamp" <= c.created_utc + INTERVAL 30 MINUTE)
SELECT a.ticker, a.created_utc, a.id, a.body_sentiment_score, a.price_at, a.trade_time, b.price_30m,
  CASE WHEN a.price_at <> 0 THEN b.price_30m / a.price_at - 1 END AS return_30m
FROM a JOIN b USING (ticker, created_utc, id)"""

BUCKETS_CTE = f"""{COMMENTS_CTE}, {TRADES_CTE},
talk AS (SELECT ticker, time_bucket(INTERVAL 30 MINUTE, created_utc) AS bucket_start, count(*) AS comments,
           avg(body_sentiment_score) AS avg_sentiment FROM comments GROUP BY ALL),
closes AS (SELECT symbol, time_bucket(INTERVAL 30 MINUTE, "timestamp") AS bucket_start,
             arg_max(price, "timestamp") AS close FROM trades GROUP BY ALL),
buckets AS (
  SELECT t.ticker, t.bucket_start, t.comments, t.avg_sentiment, c.close, n.close AS next_close,
    CASE WHEN c.close <> 0 THEN n.close / c.close - 1 END AS next_return
  FROM talk t
  LEFT JOIN closes c ON c.symbol = t.ticker AND c.bucket_start = t.bucket_start
  LEFT JOIN closes n ON n.symbol = t.ticker AND n.bucket_start = t.bucket_start + INTERVAL 30 MINUTE)"""

SENTIMENT_VS_NEXT_RETURN_SQL = f"WITH {BUCKETS_CTE} SELECT * FROM buckets"

PRICE_SENTIMENT_CORRELATION_SQL = f"""WITH {BUCKETS_CTE}
SELECT ticker, count(*) AS pairs,
  CASE WHEN count(*) >= 3 AND var_samp(avg_sentiment) > 0 AND var_samp(next_return) > 0
       THEN corr(avg_sentiment, next_return) END AS correlation
FROM buckets WHERE avg_sentiment IS NOT NULL AND next_return IS NOT NULL GROUP BY ticker"""

HOURLY_CTE = f"""{COMMENTS_CTE}, {TRADES_CTE},
tr AS (SELECT symbol AS ticker, date_trunc('hour', "timestamp") AS hour, count(*) AS trades, sum(volume) AS volume,
         arg_max(price, "timestamp") AS close FROM trades GROUP BY ALL),
tk AS (SELECT ticker, date_trunc('hour', created_utc) AS hour, count(*) AS mentions,
         avg(body_sentiment_score) AS avg_sentiment FROM comments GROUP BY ALL),
hourly AS (
  SELECT coalesce(tr.ticker, tk.ticker) AS ticker, coalesce(tr.hour, tk.hour) AS hour,
    coalesce(tr.trades, 0) AS trades, tr.volume, tr.close, coalesce(tk.mentions, 0) AS mentions, tk.avg_sentiment
  FROM tr FULL OUTER JOIN tk ON tr.ticker = tk.ticker AND tr.hour = tk.hour)"""

HOURLY_ACTIVITY_JOIN_SQL = f"WITH {HOURLY_CTE} SELECT * FROM hourly"

MENTION_RETURN_LEAD_LAG_SQL = f"""WITH {HOURLY_CTE},
rets AS (SELECT a.ticker, a.hour, CASE WHEN b.close <> 0 THEN a.close / b.close - 1 END AS ret
         FROM hourly a JOIN hourly b ON a.ticker = b.ticker AND b.hour = a.hour - INTERVAL 1 HOUR
         WHERE a.close IS NOT NULL AND b.close IS NOT NULL),
fanned AS (SELECT h.ticker, CAST(h.mentions AS DOUBLE) AS x, l.lag, h.hour + to_hours(l.lag) AS target
           FROM hourly h, unnest(range(-3, 4)) AS l(lag)),
paired AS (SELECT f.ticker, f.lag, f.x, r.ret AS y FROM fanned f
           JOIN rets r ON r.ticker = f.ticker AND r.hour = f.target AND r.ret IS NOT NULL)
SELECT ticker, CAST(lag AS INTEGER) AS lag, count(*) AS pairs,
  CASE WHEN count(*) >= 3 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS correlation
FROM paired GROUP BY ticker, lag"""
