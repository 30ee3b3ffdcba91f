-- alarm_state_history: reference result in DuckDB SQL over the input tables, used to test the Spark query.
WITH h AS (
  SELECT 'quality' AS alarm_name, timezone('UTC', time_bucket(INTERVAL 1 HOUR, ts)) AS hour_start, sum(value) >= 1 AS firing
FROM metric_points
WHERE namespace = 'IndicadoresLeitura' AND metric_name = 'QualidadeChecksFalhos'
GROUP BY 2
 
UNION ALL SELECT 'ingest', timezone('UTC', time_bucket(INTERVAL 1 HOUR, ts)), min(value) < 1
FROM metric_points
WHERE namespace = 'IndicadoresLeitura' AND metric_name = 'IngestaoSucesso'
GROUP BY 2),
span AS (SELECT alarm_name, min(hour_start) AS lo, max(hour_start) AS hi
FROM h
GROUP BY 1),
cal AS (SELECT s.alarm_name, g.hour_start
FROM span s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 HOUR)) AS hour_start) g),
st AS (SELECT c.alarm_name, c.hour_start, CASE WHEN coalesce(h.firing, false) THEN 'ALARM' ELSE 'OK' END AS state
FROM cal c
LEFT JOIN h ON c.alarm_name = h.alarm_name AND c.hour_start = h.hour_start),
ch AS (SELECT *, lag(state) OVER (PARTITION BY alarm_name
ORDER BY hour_start) AS prev
FROM st)
SELECT alarm_name, hour_start, state
FROM ch
WHERE prev IS NULL OR prev <> state
