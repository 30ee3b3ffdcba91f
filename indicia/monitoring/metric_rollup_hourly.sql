-- metric_rollup_hourly: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT namespace, metric_name, timezone('UTC', time_bucket(INTERVAL 1 HOUR, ts)) AS hour_start, count(*) AS samples, sum(value) AS sum_value, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM metric_points
GROUP BY 1, 2, 3
