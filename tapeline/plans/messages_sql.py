"""Reference SQL (DuckDB dialect) for jobs in ``plans.messages`` that need no decoding."""

DISTINCT_TOPICS_SQL = "SELECT topic, count(*) AS messages FROM topic_messages GROUP BY topic"

OFFSET_GAP_CHECK_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
  count(DISTINCT "offset") AS distinct_offsets,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
  count(*) - count(DISTINCT "offset") AS repeated
FROM topic_messages GROUP BY topic, "partition" """

DROP_PRODUCER_RETRIES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", copies FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset") AS rn,
    count(*) OVER (PARTITION BY topic, key, value) AS copies
  FROM topic_messages) WHERE rn = 1"""

HEAVY_MESSAGE_KEYS_SQL = """
SELECT topic, key, count(*) AS est_messages FROM topic_messages GROUP BY topic, key
ORDER BY est_messages DESC, topic, key LIMIT 10"""

TRADE_ELEMENTS_CTE = """
parsed AS (
  SELECT frame_seq, received_at, frame,
    TRY_CAST(frame AS JSON) AS j FROM trade_frames),
elems AS (
  SELECT frame_seq, received_at, CAST(u.i - 1 AS INTEGER) AS pos, j->'data'->(u.i - 1) AS e
  FROM parsed, range(1, CAST(coalesce(json_array_length(j->'data'), 0) AS BIGINT) + 1) AS u(i)
  WHERE json_type(j) = 'OBJECT' AND json_type(j->'type') = 'VARCHAR' AND j->>'type' = 'trade'
    AND json_type(j->'data') = 'ARRAY')"""

PARSE_TRADE_FRAMES_SQL = f"""WITH {TRADE_ELEMENTS_CTE}
SELECT frame_seq, pos, received_at,
  CASE WHEN json_type(e->'c') = 'ARRAY' THEN CAST(e->'c' AS VARCHAR[]) END AS c,
  CAST(e->>'p' AS DOUBLE) AS p, e->>'s' AS s, CAST(e->>'t' AS BIGINT) AS t, CAST(e->>'v' AS DOUBLE) AS v
FROM elems"""

FILTER_DICTIONARY_TRADES_SQL = f"""WITH {TRADE_ELEMENTS_CTE}
SELECT frame_seq, pos, received_at,
  CASE WHEN json_type(e->'c') = 'ARRAY' THEN CAST(e->'c' AS VARCHAR[]) END AS c,
  CAST(e->>'p' AS DOUBLE) AS p, e->>'s' AS s, CAST(e->>'t' AS BIGINT) AS t, CAST(e->>'v' AS DOUBLE) AS v
FROM elems WHERE e->>'s' IN (SELECT ticker FROM ticker_names)"""

CLASSIFY_FRAMES_SQL = """
WITH parsed AS (SELECT frame_seq, received_at, TRY_CAST(frame AS JSON) AS j FROM trade_frames)
SELECT frame_seq, received_at,
  CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'invalid'
       WHEN json_type(j->'type') = 'VARCHAR' AND j->>'type' = 'trade' AND json_type(j->'data') = 'ARRAY' THEN 'trade'
       WHEN json_type(j->'type') = 'VARCHAR' AND j->>'type' = 'ping' THEN 'ping'
       WHEN json_type(j->'type') = 'VARCHAR' AND j->>'type' = 'error' THEN 'error'
       ELSE 'other' END AS kind,
  CAST(CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j->'type') = 'VARCHAR'
            AND j->>'type' = 'trade' AND json_type(j->'data') = 'ARRAY'
       THEN json_array_length(j->'data') ELSE 0 END AS INTEGER) AS elements
FROM parsed"""

DROP_RESENT_FRAMES_SQL = """
WITH parsed AS (SELECT *, TRY_CAST(frame AS JSON) AS j FROM trade_frames),
trades AS (SELECT * FROM parsed WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j->'type') = 'VARCHAR'
           AND j->>'type' = 'trade' AND json_type(j->'data') = 'ARRAY')
SELECT min(frame_seq) AS frame_seq, arg_min(received_at, frame_seq) AS received_at, frame, count(*) AS copies
FROM trades GROUP BY frame"""
