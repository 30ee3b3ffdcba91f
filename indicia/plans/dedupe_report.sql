-- dedupe_report: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT 'uf_results' AS source_table, (SELECT count(*)
FROM uf_results) AS rows_in, (SELECT count(*)
FROM (SELECT DISTINCT CAST(ano AS BIGINT) AS ano, sigla_uf, CASE CAST(rede AS VARCHAR) WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CAST(rede AS VARCHAR) END AS rede, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN regexp_matches(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS media_portugues, CASE WHEN proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0) THEN 0.0 ELSE proporcao_aluno_nivel_0 END AS proporcao_aluno_nivel_0, CASE WHEN proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1) THEN 0.0 ELSE proporcao_aluno_nivel_1 END AS proporcao_aluno_nivel_1, CASE WHEN proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2) THEN 0.0 ELSE proporcao_aluno_nivel_2 END AS proporcao_aluno_nivel_2, CASE WHEN proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3) THEN 0.0 ELSE proporcao_aluno_nivel_3 END AS proporcao_aluno_nivel_3, CASE WHEN proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4) THEN 0.0 ELSE proporcao_aluno_nivel_4 END AS proporcao_aluno_nivel_4, CASE WHEN proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5) THEN 0.0 ELSE proporcao_aluno_nivel_5 END AS proporcao_aluno_nivel_5, CASE WHEN proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6) THEN 0.0 ELSE proporcao_aluno_nivel_6 END AS proporcao_aluno_nivel_6, CASE WHEN proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7) THEN 0.0 ELSE proporcao_aluno_nivel_7 END AS proporcao_aluno_nivel_7, CASE WHEN proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8) THEN 0.0 ELSE proporcao_aluno_nivel_8 END AS proporcao_aluno_nivel_8
FROM uf_results) c) AS rows_out, (SELECT count(*)
FROM uf_results) - (SELECT count(*)
FROM (SELECT DISTINCT CAST(ano AS BIGINT) AS ano, sigla_uf, CASE CAST(rede AS VARCHAR) WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CAST(rede AS VARCHAR) END AS rede, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN regexp_matches(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS media_portugues, CASE WHEN proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0) THEN 0.0 ELSE proporcao_aluno_nivel_0 END AS proporcao_aluno_nivel_0, CASE WHEN proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1) THEN 0.0 ELSE proporcao_aluno_nivel_1 END AS proporcao_aluno_nivel_1, CASE WHEN proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2) THEN 0.0 ELSE proporcao_aluno_nivel_2 END AS proporcao_aluno_nivel_2, CASE WHEN proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3) THEN 0.0 ELSE proporcao_aluno_nivel_3 END AS proporcao_aluno_nivel_3, CASE WHEN proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4) THEN 0.0 ELSE proporcao_aluno_nivel_4 END AS proporcao_aluno_nivel_4, CASE WHEN proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5) THEN 0.0 ELSE proporcao_aluno_nivel_5 END AS proporcao_aluno_nivel_5, CASE WHEN proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6) THEN 0.0 ELSE proporcao_aluno_nivel_6 END AS proporcao_aluno_nivel_6, CASE WHEN proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7) THEN 0.0 ELSE proporcao_aluno_nivel_7 END AS proporcao_aluno_nivel_7, CASE WHEN proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8) THEN 0.0 ELSE proporcao_aluno_nivel_8 END AS proporcao_aluno_nivel_8
FROM uf_results) c) AS duplicates_removed
UNION ALL SELECT 'uf_targets' AS source_table, (SELECT count(*)
FROM uf_targets) AS rows_in, (SELECT count(*)
FROM (SELECT DISTINCT CAST(ano AS BIGINT) AS ano, sigla_uf, CASE CAST(rede AS VARCHAR) WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CAST(rede AS VARCHAR) END AS rede, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN NOT isnan(meta_alfabetizacao_2024) THEN meta_alfabetizacao_2024 END AS meta_alfabetizacao_2024, CASE WHEN NOT isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 END AS meta_alfabetizacao_2025, CASE WHEN NOT isnan(meta_alfabetizacao_2026) THEN meta_alfabetizacao_2026 END AS meta_alfabetizacao_2026, CASE WHEN NOT isnan(meta_alfabetizacao_2027) THEN meta_alfabetizacao_2027 END AS meta_alfabetizacao_2027, CASE WHEN NOT isnan(meta_alfabetizacao_2028) THEN meta_alfabetizacao_2028 END AS meta_alfabetizacao_2028, CASE WHEN NOT isnan(meta_alfabetizacao_2029) THEN meta_alfabetizacao_2029 END AS meta_alfabetizacao_2029, CASE WHEN NOT isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 END AS meta_alfabetizacao_2030, CASE WHEN NOT isnan(percentual_participacao) THEN percentual_participacao END AS percentual_participacao
FROM uf_targets) c) AS rows_out, (SELECT count(*)
FROM uf_targets) - (SELECT count(*)
FROM (SELECT DISTINCT CAST(ano AS BIGINT) AS ano, sigla_uf, CASE CAST(rede AS VARCHAR) WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CAST(rede AS VARCHAR) END AS rede, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN NOT isnan(meta_alfabetizacao_2024) THEN meta_alfabetizacao_2024 END AS meta_alfabetizacao_2024, CASE WHEN NOT isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 END AS meta_alfabetizacao_2025, CASE WHEN NOT isnan(meta_alfabetizacao_2026) THEN meta_alfabetizacao_2026 END AS meta_alfabetizacao_2026, CASE WHEN NOT isnan(meta_alfabetizacao_2027) THEN meta_alfabetizacao_2027 END AS meta_alfabetizacao_2027, CASE WHEN NOT isnan(meta_alfabetizacao_2028) THEN meta_alfabetizacao_2028 END AS meta_alfabetizacao_2028, CASE WHEN NOT isnan(meta_alfabetizacao_2029) THEN meta_alfabetizacao_2029 END AS meta_alfabetizacao_2029, CASE WHEN NOT isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 END AS meta_alfabetizacao_2030, CASE WHEN NOT isnan(percentual_participacao) THEN percentual_participacao END AS percentual_participacao
FROM uf_targets) c) AS duplicates_removed
UNION ALL SELECT 'municipal_results' AS source_table, (SELECT count(*)
FROM municipal_results) AS rows_in, (SELECT count(*)
FROM (SELECT DISTINCT CAST(ano AS BIGINT) AS ano, CAST(id_municipio AS VARCHAR) AS id_municipio, CASE CASE WHEN rede = floor(rede) THEN CAST(CAST(rede AS BIGINT) AS VARCHAR) ELSE CAST(rede AS VARCHAR) END WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CASE WHEN rede = floor(rede) THEN CAST(CAST(rede AS BIGINT) AS VARCHAR) ELSE CAST(rede AS VARCHAR) END END AS rede, nome_municipio, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN NOT isnan(media_portugues) THEN media_portugues END AS media_portugues, CASE WHEN proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0) THEN 0.0 ELSE proporcao_aluno_nivel_0 END AS proporcao_aluno_nivel_0, CASE WHEN proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1) THEN 0.0 ELSE proporcao_aluno_nivel_1 END AS proporcao_aluno_nivel_1, CASE WHEN proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2) THEN 0.0 ELSE proporcao_aluno_nivel_2 END AS proporcao_aluno_nivel_2, CASE WHEN proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3) THEN 0.0 ELSE proporcao_aluno_nivel_3 END AS proporcao_aluno_nivel_3, CASE WHEN proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4) THEN 0.0 ELSE proporcao_aluno_nivel_4 END AS proporcao_aluno_nivel_4, CASE WHEN proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5) THEN 0.0 ELSE proporcao_aluno_nivel_5 END AS proporcao_aluno_nivel_5, CASE WHEN proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6) THEN 0.0 ELSE proporcao_aluno_nivel_6 END AS proporcao_aluno_nivel_6, CASE WHEN proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7) THEN 0.0 ELSE proporcao_aluno_nivel_7 END AS proporcao_aluno_nivel_7, CASE WHEN proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8) THEN 0.0 ELSE proporcao_aluno_nivel_8 END AS proporcao_aluno_nivel_8
FROM municipal_results) c) AS rows_out, (SELECT count(*)
FROM municipal_results) - (SELECT count(*)
FROM (SELECT DISTINCT CAST(ano AS BIGINT) AS ano, CAST(id_municipio AS VARCHAR) AS id_municipio, CASE CASE WHEN rede = floor(rede) THEN CAST(CAST(rede AS BIGINT) AS VARCHAR) ELSE CAST(rede AS VARCHAR) END WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CASE WHEN rede = floor(rede) THEN CAST(CAST(rede AS BIGINT) AS VARCHAR) ELSE CAST(rede AS VARCHAR) END END AS rede, nome_municipio, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN NOT isnan(media_portugues) THEN media_portugues END AS media_portugues, CASE WHEN proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0) THEN 0.0 ELSE proporcao_aluno_nivel_0 END AS proporcao_aluno_nivel_0, CASE WHEN proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1) THEN 0.0 ELSE proporcao_aluno_nivel_1 END AS proporcao_aluno_nivel_1, CASE WHEN proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2) THEN 0.0 ELSE proporcao_aluno_nivel_2 END AS proporcao_aluno_nivel_2, CASE WHEN proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3) THEN 0.0 ELSE proporcao_aluno_nivel_3 END AS proporcao_aluno_nivel_3, CASE WHEN proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4) THEN 0.0 ELSE proporcao_aluno_nivel_4 END AS proporcao_aluno_nivel_4, CASE WHEN proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5) THEN 0.0 ELSE proporcao_aluno_nivel_5 END AS proporcao_aluno_nivel_5, CASE WHEN proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6) THEN 0.0 ELSE proporcao_aluno_nivel_6 END AS proporcao_aluno_nivel_6, CASE WHEN proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7) THEN 0.0 ELSE proporcao_aluno_nivel_7 END AS proporcao_aluno_nivel_7, CASE WHEN proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8) THEN 0.0 ELSE proporcao_aluno_nivel_8 END AS proporcao_aluno_nivel_8
FROM municipal_results) c) AS duplicates_removed
UNION ALL SELECT 'municipal_targets' AS source_table, (SELECT count(*)
FROM municipal_targets) AS rows_in, (SELECT count(*)
FROM (SELECT DISTINCT CAST(ano AS BIGINT) AS ano, CAST(id_municipio AS VARCHAR) AS id_municipio, CASE CAST(rede AS VARCHAR) WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CAST(rede AS VARCHAR) END AS rede, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN NOT isnan(nivel_alfabetizacao) THEN nivel_alfabetizacao END AS nivel_alfabetizacao, CASE WHEN NOT isnan(meta_alfabetizacao_2024) THEN meta_alfabetizacao_2024 END AS meta_alfabetizacao_2024, CASE WHEN NOT isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 END AS meta_alfabetizacao_2025, CASE WHEN NOT isnan(meta_alfabetizacao_2026) THEN meta_alfabetizacao_2026 END AS meta_alfabetizacao_2026, CASE WHEN NOT isnan(meta_alfabetizacao_2027) THEN meta_alfabetizacao_2027 END AS meta_alfabetizacao_2027, CASE WHEN NOT isnan(meta_alfabetizacao_2028) THEN meta_alfabetizacao_2028 END AS meta_alfabetizacao_2028, CASE WHEN NOT isnan(meta_alfabetizacao_2029) THEN meta_alfabetizacao_2029 END AS meta_alfabetizacao_2029, CASE WHEN NOT isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 END AS meta_alfabetizacao_2030, CASE WHEN NOT isnan(percentual_participacao) THEN percentual_participacao END AS percentual_participacao
FROM municipal_targets) c) AS rows_out, (SELECT count(*)
FROM municipal_targets) - (SELECT count(*)
FROM (SELECT DISTINCT CAST(ano AS BIGINT) AS ano, CAST(id_municipio AS VARCHAR) AS id_municipio, CASE CAST(rede AS VARCHAR) WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CAST(rede AS VARCHAR) END AS rede, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN NOT isnan(nivel_alfabetizacao) THEN nivel_alfabetizacao END AS nivel_alfabetizacao, CASE WHEN NOT isnan(meta_alfabetizacao_2024) THEN meta_alfabetizacao_2024 END AS meta_alfabetizacao_2024, CASE WHEN NOT isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 END AS meta_alfabetizacao_2025, CASE WHEN NOT isnan(meta_alfabetizacao_2026) THEN meta_alfabetizacao_2026 END AS meta_alfabetizacao_2026, CASE WHEN NOT isnan(meta_alfabetizacao_2027) THEN meta_alfabetizacao_2027 END AS meta_alfabetizacao_2027, CASE WHEN NOT isnan(meta_alfabetizacao_2028) THEN meta_alfabetizacao_2028 END AS meta_alfabetizacao_2028, CASE WHEN NOT isnan(meta_alfabetizacao_2029) THEN meta_alfabetizacao_2029 END AS meta_alfabetizacao_2029, CASE WHEN NOT isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 END AS meta_alfabetizacao_2030, CASE WHEN NOT isnan(percentual_participacao) THEN percentual_participacao END AS percentual_participacao
FROM municipal_targets) c) AS duplicates_removed
