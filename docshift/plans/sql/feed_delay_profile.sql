WITH feed AS (SELECT DISTINCT * FROM doc_changes WHERE event_ts IS NOT NULL),
d AS (SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS day, epoch_us(ingest_ts) - epoch_us(event_ts) AS micros, (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000.0 AS delay FROM feed)
SELECT day, count(*) AS changes, count(*) FILTER (WHERE delay > 7200) AS late_changes, avg(micros) / 1000000 AS mean_delay_s,
  CAST(floor(max(delay)) AS BIGINT) AS max_delay_s
FROM d GROUP BY day
