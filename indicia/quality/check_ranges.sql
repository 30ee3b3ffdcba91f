-- check_ranges: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT 'uf_results' AS source_table, 'taxa_alfabetizacao' AS column_name, CAST(0 AS DOUBLE) AS min, CAST(100 AS DOUBLE) AS max, count(*) FILTER (WHERE v < 0) + count(*) FILTER (WHERE v > 100) AS violations, count(*) FILTER (WHERE v < 0) + count(*) FILTER (WHERE v > 100) = 0 AS passed
FROM (SELECT CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS v
FROM uf_results) x
UNION ALL SELECT 'uf_results' AS source_table, 'media_portugues' AS column_name, CAST(500 AS DOUBLE) AS min, CAST(1000 AS DOUBLE) AS max, count(*) FILTER (WHERE v < 500) + count(*) FILTER (WHERE v > 1000) AS violations, count(*) FILTER (WHERE v < 500) + count(*) FILTER (WHERE v > 1000) = 0 AS passed
FROM (SELECT CASE WHEN regexp_matches(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v
FROM uf_results) x
UNION ALL SELECT 'municipal_results' AS source_table, 'taxa_alfabetizacao' AS column_name, CAST(0 AS DOUBLE) AS min, CAST(100 AS DOUBLE) AS max, count(*) FILTER (WHERE v < 0) + count(*) FILTER (WHERE v > 100) AS violations, count(*) FILTER (WHERE v < 0) + count(*) FILTER (WHERE v > 100) = 0 AS passed
FROM (SELECT CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS v
FROM municipal_results) x
UNION ALL SELECT 'municipal_results' AS source_table, 'media_portugues' AS column_name, CAST(500 AS DOUBLE) AS min, CAST(1000 AS DOUBLE) AS max, count(*) FILTER (WHERE v < 500) + count(*) FILTER (WHERE v > 1000) AS violations, count(*) FILTER (WHERE v < 500) + count(*) FILTER (WHERE v > 1000) = 0 AS passed
FROM (SELECT CASE WHEN NOT isnan(media_portugues) THEN media_portugues END AS v
FROM municipal_results) x
