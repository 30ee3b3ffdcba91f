-- measure_parse_report: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT 'uf_results' AS source_table, 'taxa_alfabetizacao' AS column_name, count(*) AS rows, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) AS nulls, count(*) FILTER (WHERE isnan(taxa_alfabetizacao)) AS unparsable, count(*) - count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) - count(*) FILTER (WHERE isnan(taxa_alfabetizacao)) AS parsed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'media_portugues' AS column_name, count(*) AS rows, count(*) FILTER (WHERE media_portugues IS NULL) AS nulls, count(*) FILTER (WHERE media_portugues IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AS unparsable, count(*) - count(*) FILTER (WHERE media_portugues IS NULL) - count(*) FILTER (WHERE media_portugues IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AS parsed
FROM uf_results
UNION ALL SELECT 'uf_targets' AS source_table, 'taxa_alfabetizacao' AS column_name, count(*) AS rows, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) AS nulls, count(*) FILTER (WHERE isnan(taxa_alfabetizacao)) AS unparsable, count(*) - count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) - count(*) FILTER (WHERE isnan(taxa_alfabetizacao)) AS parsed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2024' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2024 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2024)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2024 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2024)) AS parsed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2025' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2025 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2025)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2025 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2025)) AS parsed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2026' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2026 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2026)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2026 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2026)) AS parsed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2027' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2027 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2027)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2027 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2027)) AS parsed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2028' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2028 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2028)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2028 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2028)) AS parsed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2029' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2029 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2029)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2029 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2029)) AS parsed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2030' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2030 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2030)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2030 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2030)) AS parsed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'percentual_participacao' AS column_name, count(*) AS rows, count(*) FILTER (WHERE percentual_participacao IS NULL) AS nulls, count(*) FILTER (WHERE isnan(percentual_participacao)) AS unparsable, count(*) - count(*) FILTER (WHERE percentual_participacao IS NULL) - count(*) FILTER (WHERE isnan(percentual_participacao)) AS parsed
FROM uf_targets
UNION ALL SELECT 'municipal_results' AS source_table, 'taxa_alfabetizacao' AS column_name, count(*) AS rows, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) AS nulls, count(*) FILTER (WHERE isnan(taxa_alfabetizacao)) AS unparsable, count(*) - count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) - count(*) FILTER (WHERE isnan(taxa_alfabetizacao)) AS parsed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'media_portugues' AS column_name, count(*) AS rows, count(*) FILTER (WHERE media_portugues IS NULL) AS nulls, count(*) FILTER (WHERE isnan(media_portugues)) AS unparsable, count(*) - count(*) FILTER (WHERE media_portugues IS NULL) - count(*) FILTER (WHERE isnan(media_portugues)) AS parsed
FROM municipal_results
UNION ALL SELECT 'municipal_targets' AS source_table, 'taxa_alfabetizacao' AS column_name, count(*) AS rows, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) AS nulls, count(*) FILTER (WHERE isnan(taxa_alfabetizacao)) AS unparsable, count(*) - count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) - count(*) FILTER (WHERE isnan(taxa_alfabetizacao)) AS parsed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'nivel_alfabetizacao' AS column_name, count(*) AS rows, count(*) FILTER (WHERE nivel_alfabetizacao IS NULL) AS nulls, count(*) FILTER (WHERE isnan(nivel_alfabetizacao)) AS unparsable, count(*) - count(*) FILTER (WHERE nivel_alfabetizacao IS NULL) - count(*) FILTER (WHERE isnan(nivel_alfabetizacao)) AS parsed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2024' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2024 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2024)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2024 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2024)) AS parsed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2025' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2025 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2025)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2025 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2025)) AS parsed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2026' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2026 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2026)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2026 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2026)) AS parsed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2027' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2027 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2027)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2027 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2027)) AS parsed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2028' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2028 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2028)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2028 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2028)) AS parsed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2029' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2029 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2029)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2029 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2029)) AS parsed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2030' AS column_name, count(*) AS rows, count(*) FILTER (WHERE meta_alfabetizacao_2030 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(meta_alfabetizacao_2030)) AS unparsable, count(*) - count(*) FILTER (WHERE meta_alfabetizacao_2030 IS NULL) - count(*) FILTER (WHERE isnan(meta_alfabetizacao_2030)) AS parsed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'percentual_participacao' AS column_name, count(*) AS rows, count(*) FILTER (WHERE percentual_participacao IS NULL) AS nulls, count(*) FILTER (WHERE isnan(percentual_participacao)) AS unparsable, count(*) - count(*) FILTER (WHERE percentual_participacao IS NULL) - count(*) FILTER (WHERE isnan(percentual_participacao)) AS parsed
FROM municipal_targets
