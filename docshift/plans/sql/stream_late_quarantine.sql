WITH feed AS (SELECT DISTINCT * FROM doc_changes)
SELECT change_id, _id, event_ts, ingest_ts, CAST(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS delay_s
FROM feed WHERE event_ts IS NOT NULL AND epoch_us(ingest_ts) - epoch_us(event_ts) > 7200000000
