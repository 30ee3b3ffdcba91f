-- check_duplicates: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT 'uf_results' AS source_table, 'ano,sigla_uf,rede' AS key_columns, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys, CAST(sum(n) AS BIGINT) - count(*) AS violations, CAST(sum(n) AS BIGINT) - count(*) = 0 AS passed
FROM (SELECT count(*) AS n
FROM uf_results
GROUP BY ano,sigla_uf,rede) g
UNION ALL SELECT 'uf_targets' AS source_table, 'ano,sigla_uf,rede' AS key_columns, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys, CAST(sum(n) AS BIGINT) - count(*) AS violations, CAST(sum(n) AS BIGINT) - count(*) = 0 AS passed
FROM (SELECT count(*) AS n
FROM uf_targets
GROUP BY ano,sigla_uf,rede) g
UNION ALL SELECT 'municipal_results' AS source_table, 'ano,id_municipio,rede' AS key_columns, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys, CAST(sum(n) AS BIGINT) - count(*) AS violations, CAST(sum(n) AS BIGINT) - count(*) = 0 AS passed
FROM (SELECT count(*) AS n
FROM municipal_results
GROUP BY ano,id_municipio,rede) g
UNION ALL SELECT 'municipal_targets' AS source_table, 'ano,id_municipio,rede' AS key_columns, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys, CAST(sum(n) AS BIGINT) - count(*) AS violations, CAST(sum(n) AS BIGINT) - count(*) = 0 AS passed
FROM (SELECT count(*) AS n
FROM municipal_targets
GROUP BY ano,id_municipio,rede) g
