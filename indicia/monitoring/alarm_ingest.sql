-- alarm_ingest: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT timezone('UTC', time_bucket(INTERVAL 1 HOUR, ts)) AS hour_start, count(*) AS points, min(value) AS min_value, min(value) < 1 AS firing
FROM metric_points
WHERE namespace = 'IndicadoresLeitura' AND metric_name = 'IngestaoSucesso'
GROUP BY 1
