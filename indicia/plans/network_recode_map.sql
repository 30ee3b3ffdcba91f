-- network_recode_map: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT 'uf_results' AS source_table, raw_value, CASE raw_value WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE raw_value END AS label, count(*) AS row_count
FROM (SELECT CAST(rede AS VARCHAR) AS raw_value
FROM uf_results) x
GROUP BY raw_value
UNION ALL SELECT 'uf_targets' AS source_table, raw_value, CASE raw_value WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE raw_value END AS label, count(*) AS row_count
FROM (SELECT CAST(rede AS VARCHAR) AS raw_value
FROM uf_targets) x
GROUP BY raw_value
UNION ALL SELECT 'municipal_results' AS source_table, raw_value, CASE raw_value WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE raw_value END AS label, count(*) AS row_count
FROM (SELECT CASE WHEN rede = floor(rede) THEN CAST(CAST(rede AS BIGINT) AS VARCHAR) ELSE CAST(rede AS VARCHAR) END AS raw_value
FROM municipal_results) x
GROUP BY raw_value
UNION ALL SELECT 'municipal_targets' AS source_table, raw_value, CASE raw_value WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE raw_value END AS label, count(*) AS row_count
FROM (SELECT CAST(rede AS VARCHAR) AS raw_value
FROM municipal_targets) x
GROUP BY raw_value
