-- check_completeness: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT 'uf_results' AS source_table, 'ano' AS column_name, count(*) FILTER (WHERE ano IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE ano IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE ano IS NULL) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'sigla_uf' AS column_name, count(*) FILTER (WHERE sigla_uf IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE sigla_uf IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE sigla_uf IS NULL) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'rede' AS column_name, count(*) FILTER (WHERE rede IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE rede IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE rede IS NULL) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'taxa_alfabetizacao' AS column_name, count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'media_portugues' AS column_name, count(*) FILTER (WHERE media_portugues IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE media_portugues IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE media_portugues IS NULL) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'proporcao_aluno_nivel_0' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0))) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'proporcao_aluno_nivel_1' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1))) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'proporcao_aluno_nivel_2' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2))) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'proporcao_aluno_nivel_3' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3))) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'proporcao_aluno_nivel_4' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4))) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'proporcao_aluno_nivel_5' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5))) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'proporcao_aluno_nivel_6' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6))) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'proporcao_aluno_nivel_7' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7))) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_results' AS source_table, 'proporcao_aluno_nivel_8' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8))) = 0 AS passed
FROM uf_results
UNION ALL SELECT 'uf_targets' AS source_table, 'ano' AS column_name, count(*) FILTER (WHERE ano IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE ano IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE ano IS NULL) = 0 AS passed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'sigla_uf' AS column_name, count(*) FILTER (WHERE sigla_uf IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE sigla_uf IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE sigla_uf IS NULL) = 0 AS passed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'rede' AS column_name, count(*) FILTER (WHERE rede IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE rede IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE rede IS NULL) = 0 AS passed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'taxa_alfabetizacao' AS column_name, count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) = 0 AS passed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2024' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2024 IS NULL OR isnan(meta_alfabetizacao_2024))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2024 IS NULL OR isnan(meta_alfabetizacao_2024))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2024 IS NULL OR isnan(meta_alfabetizacao_2024))) = 0 AS passed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2025' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2025 IS NULL OR isnan(meta_alfabetizacao_2025))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2025 IS NULL OR isnan(meta_alfabetizacao_2025))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2025 IS NULL OR isnan(meta_alfabetizacao_2025))) = 0 AS passed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2026' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2026 IS NULL OR isnan(meta_alfabetizacao_2026))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2026 IS NULL OR isnan(meta_alfabetizacao_2026))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2026 IS NULL OR isnan(meta_alfabetizacao_2026))) = 0 AS passed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2027' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2027 IS NULL OR isnan(meta_alfabetizacao_2027))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2027 IS NULL OR isnan(meta_alfabetizacao_2027))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2027 IS NULL OR isnan(meta_alfabetizacao_2027))) = 0 AS passed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2028' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2028 IS NULL OR isnan(meta_alfabetizacao_2028))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2028 IS NULL OR isnan(meta_alfabetizacao_2028))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2028 IS NULL OR isnan(meta_alfabetizacao_2028))) = 0 AS passed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2029' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2029 IS NULL OR isnan(meta_alfabetizacao_2029))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2029 IS NULL OR isnan(meta_alfabetizacao_2029))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2029 IS NULL OR isnan(meta_alfabetizacao_2029))) = 0 AS passed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'meta_alfabetizacao_2030' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2030 IS NULL OR isnan(meta_alfabetizacao_2030))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2030 IS NULL OR isnan(meta_alfabetizacao_2030))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2030 IS NULL OR isnan(meta_alfabetizacao_2030))) = 0 AS passed
FROM uf_targets
UNION ALL SELECT 'uf_targets' AS source_table, 'percentual_participacao' AS column_name, count(*) FILTER (WHERE (percentual_participacao IS NULL OR isnan(percentual_participacao))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (percentual_participacao IS NULL OR isnan(percentual_participacao))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (percentual_participacao IS NULL OR isnan(percentual_participacao))) = 0 AS passed
FROM uf_targets
UNION ALL SELECT 'municipal_results' AS source_table, 'ano' AS column_name, count(*) FILTER (WHERE ano IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE ano IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE ano IS NULL) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'id_municipio' AS column_name, count(*) FILTER (WHERE id_municipio IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE id_municipio IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE id_municipio IS NULL) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'rede' AS column_name, count(*) FILTER (WHERE (rede IS NULL OR isnan(rede))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (rede IS NULL OR isnan(rede))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (rede IS NULL OR isnan(rede))) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'nome_municipio' AS column_name, count(*) FILTER (WHERE nome_municipio IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE nome_municipio IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE nome_municipio IS NULL) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'taxa_alfabetizacao' AS column_name, count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'media_portugues' AS column_name, count(*) FILTER (WHERE (media_portugues IS NULL OR isnan(media_portugues))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (media_portugues IS NULL OR isnan(media_portugues))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (media_portugues IS NULL OR isnan(media_portugues))) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'proporcao_aluno_nivel_0' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0))) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'proporcao_aluno_nivel_1' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1))) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'proporcao_aluno_nivel_2' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2))) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'proporcao_aluno_nivel_3' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3))) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'proporcao_aluno_nivel_4' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4))) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'proporcao_aluno_nivel_5' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5))) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'proporcao_aluno_nivel_6' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6))) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'proporcao_aluno_nivel_7' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7))) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_results' AS source_table, 'proporcao_aluno_nivel_8' AS column_name, count(*) FILTER (WHERE (proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8))) = 0 AS passed
FROM municipal_results
UNION ALL SELECT 'municipal_targets' AS source_table, 'ano' AS column_name, count(*) FILTER (WHERE ano IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE ano IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE ano IS NULL) = 0 AS passed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'id_municipio' AS column_name, count(*) FILTER (WHERE id_municipio IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE id_municipio IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE id_municipio IS NULL) = 0 AS passed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'rede' AS column_name, count(*) FILTER (WHERE rede IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE rede IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE rede IS NULL) = 0 AS passed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'taxa_alfabetizacao' AS column_name, count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) = 0 AS passed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'nivel_alfabetizacao' AS column_name, count(*) FILTER (WHERE (nivel_alfabetizacao IS NULL OR isnan(nivel_alfabetizacao))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (nivel_alfabetizacao IS NULL OR isnan(nivel_alfabetizacao))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (nivel_alfabetizacao IS NULL OR isnan(nivel_alfabetizacao))) = 0 AS passed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2024' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2024 IS NULL OR isnan(meta_alfabetizacao_2024))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2024 IS NULL OR isnan(meta_alfabetizacao_2024))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2024 IS NULL OR isnan(meta_alfabetizacao_2024))) = 0 AS passed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2025' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2025 IS NULL OR isnan(meta_alfabetizacao_2025))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2025 IS NULL OR isnan(meta_alfabetizacao_2025))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2025 IS NULL OR isnan(meta_alfabetizacao_2025))) = 0 AS passed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2026' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2026 IS NULL OR isnan(meta_alfabetizacao_2026))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2026 IS NULL OR isnan(meta_alfabetizacao_2026))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2026 IS NULL OR isnan(meta_alfabetizacao_2026))) = 0 AS passed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2027' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2027 IS NULL OR isnan(meta_alfabetizacao_2027))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2027 IS NULL OR isnan(meta_alfabetizacao_2027))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2027 IS NULL OR isnan(meta_alfabetizacao_2027))) = 0 AS passed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2028' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2028 IS NULL OR isnan(meta_alfabetizacao_2028))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2028 IS NULL OR isnan(meta_alfabetizacao_2028))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2028 IS NULL OR isnan(meta_alfabetizacao_2028))) = 0 AS passed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2029' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2029 IS NULL OR isnan(meta_alfabetizacao_2029))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2029 IS NULL OR isnan(meta_alfabetizacao_2029))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2029 IS NULL OR isnan(meta_alfabetizacao_2029))) = 0 AS passed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'meta_alfabetizacao_2030' AS column_name, count(*) FILTER (WHERE (meta_alfabetizacao_2030 IS NULL OR isnan(meta_alfabetizacao_2030))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (meta_alfabetizacao_2030 IS NULL OR isnan(meta_alfabetizacao_2030))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (meta_alfabetizacao_2030 IS NULL OR isnan(meta_alfabetizacao_2030))) = 0 AS passed
FROM municipal_targets
UNION ALL SELECT 'municipal_targets' AS source_table, 'percentual_participacao' AS column_name, count(*) FILTER (WHERE (percentual_participacao IS NULL OR isnan(percentual_participacao))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (percentual_participacao IS NULL OR isnan(percentual_participacao))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, count(*) FILTER (WHERE (percentual_participacao IS NULL OR isnan(percentual_participacao))) = 0 AS passed
FROM municipal_targets
