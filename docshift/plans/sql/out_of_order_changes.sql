WITH feed AS (SELECT DISTINCT * FROM doc_changes),
m AS (SELECT *, max(event_ts) OVER (PARTITION BY _id ORDER BY ingest_ts, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_event_ts
  FROM feed WHERE event_ts IS NOT NULL)
SELECT change_id, _id, event_ts, ingest_ts, max_earlier_event_ts FROM m WHERE max_earlier_event_ts > event_ts
