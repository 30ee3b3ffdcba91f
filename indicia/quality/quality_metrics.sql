-- quality_metrics: reference result in DuckDB SQL over the input tables, used to test the Spark query.
WITH v AS (WITH silver_uf AS (WITH r AS (SELECT DISTINCT CAST(ano AS BIGINT) AS ano, sigla_uf, CASE CAST(rede AS VARCHAR) WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CAST(rede AS VARCHAR) END AS rede, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN regexp_matches(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS media_portugues, CASE WHEN proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0) THEN 0.0 ELSE proporcao_aluno_nivel_0 END AS proporcao_aluno_nivel_0, CASE WHEN proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1) THEN 0.0 ELSE proporcao_aluno_nivel_1 END AS proporcao_aluno_nivel_1, CASE WHEN proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2) THEN 0.0 ELSE proporcao_aluno_nivel_2 END AS proporcao_aluno_nivel_2, CASE WHEN proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3) THEN 0.0 ELSE proporcao_aluno_nivel_3 END AS proporcao_aluno_nivel_3, CASE WHEN proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4) THEN 0.0 ELSE proporcao_aluno_nivel_4 END AS proporcao_aluno_nivel_4, CASE WHEN proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5) THEN 0.0 ELSE proporcao_aluno_nivel_5 END AS proporcao_aluno_nivel_5, CASE WHEN proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6) THEN 0.0 ELSE proporcao_aluno_nivel_6 END AS proporcao_aluno_nivel_6, CASE WHEN proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7) THEN 0.0 ELSE proporcao_aluno_nivel_7 END AS proporcao_aluno_nivel_7, CASE WHEN proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8) THEN 0.0 ELSE proporcao_aluno_nivel_8 END AS proporcao_aluno_nivel_8
FROM uf_results), t AS (SELECT DISTINCT CAST(ano AS BIGINT) AS ano, sigla_uf, CASE CAST(rede AS VARCHAR) WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CAST(rede AS VARCHAR) END AS rede, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN NOT isnan(meta_alfabetizacao_2024) THEN meta_alfabetizacao_2024 END AS meta_alfabetizacao_2024, CASE WHEN NOT isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 END AS meta_alfabetizacao_2025, CASE WHEN NOT isnan(meta_alfabetizacao_2026) THEN meta_alfabetizacao_2026 END AS meta_alfabetizacao_2026, CASE WHEN NOT isnan(meta_alfabetizacao_2027) THEN meta_alfabetizacao_2027 END AS meta_alfabetizacao_2027, CASE WHEN NOT isnan(meta_alfabetizacao_2028) THEN meta_alfabetizacao_2028 END AS meta_alfabetizacao_2028, CASE WHEN NOT isnan(meta_alfabetizacao_2029) THEN meta_alfabetizacao_2029 END AS meta_alfabetizacao_2029, CASE WHEN NOT isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 END AS meta_alfabetizacao_2030, CASE WHEN NOT isnan(percentual_participacao) THEN percentual_participacao END AS percentual_participacao
FROM uf_targets)
SELECT r.*, t.meta_alfabetizacao_2024, t.meta_alfabetizacao_2025, t.meta_alfabetizacao_2026, t.meta_alfabetizacao_2027, t.meta_alfabetizacao_2028, t.meta_alfabetizacao_2029, t.meta_alfabetizacao_2030, t.percentual_participacao, t.meta_alfabetizacao_2030 - r.taxa_alfabetizacao AS distancia_meta_2030
FROM r
LEFT JOIN t ON r.ano IS NOT DISTINCT FROM t.ano AND r.sigla_uf IS NOT DISTINCT FROM t.sigla_uf AND r.rede IS NOT DISTINCT FROM t.rede), silver_mun AS (WITH r AS (SELECT DISTINCT CAST(ano AS BIGINT) AS ano, CAST(id_municipio AS VARCHAR) AS id_municipio, CASE CASE WHEN rede = floor(rede) THEN CAST(CAST(rede AS BIGINT) AS VARCHAR) ELSE CAST(rede AS VARCHAR) END WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CASE WHEN rede = floor(rede) THEN CAST(CAST(rede AS BIGINT) AS VARCHAR) ELSE CAST(rede AS VARCHAR) END END AS rede, nome_municipio, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN NOT isnan(media_portugues) THEN media_portugues END AS media_portugues, CASE WHEN proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0) THEN 0.0 ELSE proporcao_aluno_nivel_0 END AS proporcao_aluno_nivel_0, CASE WHEN proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1) THEN 0.0 ELSE proporcao_aluno_nivel_1 END AS proporcao_aluno_nivel_1, CASE WHEN proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2) THEN 0.0 ELSE proporcao_aluno_nivel_2 END AS proporcao_aluno_nivel_2, CASE WHEN proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3) THEN 0.0 ELSE proporcao_aluno_nivel_3 END AS proporcao_aluno_nivel_3, CASE WHEN proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4) THEN 0.0 ELSE proporcao_aluno_nivel_4 END AS proporcao_aluno_nivel_4, CASE WHEN proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5) THEN 0.0 ELSE proporcao_aluno_nivel_5 END AS proporcao_aluno_nivel_5, CASE WHEN proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6) THEN 0.0 ELSE proporcao_aluno_nivel_6 END AS proporcao_aluno_nivel_6, CASE WHEN proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7) THEN 0.0 ELSE proporcao_aluno_nivel_7 END AS proporcao_aluno_nivel_7, CASE WHEN proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8) THEN 0.0 ELSE proporcao_aluno_nivel_8 END AS proporcao_aluno_nivel_8
FROM municipal_results), t AS (SELECT DISTINCT CAST(ano AS BIGINT) AS ano, CAST(id_municipio AS VARCHAR) AS id_municipio, CASE CAST(rede AS VARCHAR) WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CAST(rede AS VARCHAR) END AS rede, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN NOT isnan(nivel_alfabetizacao) THEN nivel_alfabetizacao END AS nivel_alfabetizacao, CASE WHEN NOT isnan(meta_alfabetizacao_2024) THEN meta_alfabetizacao_2024 END AS meta_alfabetizacao_2024, CASE WHEN NOT isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 END AS meta_alfabetizacao_2025, CASE WHEN NOT isnan(meta_alfabetizacao_2026) THEN meta_alfabetizacao_2026 END AS meta_alfabetizacao_2026, CASE WHEN NOT isnan(meta_alfabetizacao_2027) THEN meta_alfabetizacao_2027 END AS meta_alfabetizacao_2027, CASE WHEN NOT isnan(meta_alfabetizacao_2028) THEN meta_alfabetizacao_2028 END AS meta_alfabetizacao_2028, CASE WHEN NOT isnan(meta_alfabetizacao_2029) THEN meta_alfabetizacao_2029 END AS meta_alfabetizacao_2029, CASE WHEN NOT isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 END AS meta_alfabetizacao_2030, CASE WHEN NOT isnan(percentual_participacao) THEN percentual_participacao END AS percentual_participacao
FROM municipal_targets)
SELECT r.*, t.meta_alfabetizacao_2024, t.meta_alfabetizacao_2025, t.meta_alfabetizacao_2026, t.meta_alfabetizacao_2027, t.meta_alfabetizacao_2028, t.meta_alfabetizacao_2029, t.meta_alfabetizacao_2030, t.nivel_alfabetizacao, t.percentual_participacao, t.meta_alfabetizacao_2030 - r.taxa_alfabetizacao AS distancia_meta_2030
FROM r
LEFT JOIN t ON r.ano IS NOT DISTINCT FROM t.ano AND r.id_municipio IS NOT DISTINCT FROM t.id_municipio AND r.rede IS NOT DISTINCT FROM t.rede),
rows AS (
SELECT 'bronze_uf_completude' AS check_name, 'completeness' AS kind, 'uf_results' AS source_table, 'ano' AS column_name, count(*) FILTER (WHERE ano IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE ano IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM uf_results
UNION ALL SELECT 'bronze_uf_completude' AS check_name, 'completeness' AS kind, 'uf_results' AS source_table, 'sigla_uf' AS column_name, count(*) FILTER (WHERE sigla_uf IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE sigla_uf IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM uf_results
UNION ALL SELECT 'bronze_uf_completude' AS check_name, 'completeness' AS kind, 'uf_results' AS source_table, 'rede' AS column_name, count(*) FILTER (WHERE rede IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE rede IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM uf_results
UNION ALL SELECT 'bronze_uf_completude' AS check_name, 'completeness' AS kind, 'uf_results' AS source_table, 'taxa_alfabetizacao' AS column_name, count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM uf_results
UNION ALL SELECT 'bronze_uf_duplicidade', 'duplicates', 'uf_results', 'ano,sigla_uf,rede', CAST(sum(n) AS BIGINT) - count(*), NULL, NULL, NULL, CAST([] AS VARCHAR[])
FROM (SELECT count(*) AS n
FROM uf_results
GROUP BY ano,sigla_uf,rede) g
UNION ALL SELECT 'bronze_uf_consistencia', 'ranges', 'uf_results', 'taxa_alfabetizacao', count(*) FILTER (WHERE v < 0) + count(*) FILTER (WHERE v > 100), NULL, CAST(0 AS DOUBLE), CAST(100 AS DOUBLE), CAST([] AS VARCHAR[])
FROM (SELECT CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS v
FROM uf_results) x
UNION ALL SELECT 'bronze_uf_consistencia', 'ranges', 'uf_results', 'media_portugues', count(*) FILTER (WHERE v < 500) + count(*) FILTER (WHERE v > 1000), NULL, CAST(500 AS DOUBLE), CAST(1000 AS DOUBLE), CAST([] AS VARCHAR[])
FROM (SELECT CASE WHEN regexp_matches(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(CAST(media_portugues AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v
FROM uf_results) x
UNION ALL SELECT 'bronze_municipio_completude' AS check_name, 'completeness' AS kind, 'municipal_results' AS source_table, 'ano' AS column_name, count(*) FILTER (WHERE ano IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE ano IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM municipal_results
UNION ALL SELECT 'bronze_municipio_completude' AS check_name, 'completeness' AS kind, 'municipal_results' AS source_table, 'id_municipio' AS column_name, count(*) FILTER (WHERE id_municipio IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE id_municipio IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM municipal_results
UNION ALL SELECT 'bronze_municipio_completude' AS check_name, 'completeness' AS kind, 'municipal_results' AS source_table, 'rede' AS column_name, count(*) FILTER (WHERE (rede IS NULL OR isnan(rede))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (rede IS NULL OR isnan(rede))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM municipal_results
UNION ALL SELECT 'bronze_municipio_completude' AS check_name, 'completeness' AS kind, 'municipal_results' AS source_table, 'taxa_alfabetizacao' AS column_name, count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM municipal_results
UNION ALL SELECT 'bronze_municipio_duplicidade', 'duplicates', 'municipal_results', 'ano,id_municipio,rede', CAST(sum(n) AS BIGINT) - count(*), NULL, NULL, NULL, CAST([] AS VARCHAR[])
FROM (SELECT count(*) AS n
FROM municipal_results
GROUP BY ano,id_municipio,rede) g
UNION ALL SELECT 'silver_uf_completude' AS check_name, 'completeness' AS kind, 'silver_states' AS source_table, 'ano' AS column_name, count(*) FILTER (WHERE ano IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE ano IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM silver_uf
UNION ALL SELECT 'silver_uf_completude' AS check_name, 'completeness' AS kind, 'silver_states' AS source_table, 'sigla_uf' AS column_name, count(*) FILTER (WHERE sigla_uf IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE sigla_uf IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM silver_uf
UNION ALL SELECT 'silver_uf_completude' AS check_name, 'completeness' AS kind, 'silver_states' AS source_table, 'rede' AS column_name, count(*) FILTER (WHERE rede IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE rede IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM silver_uf
UNION ALL SELECT 'silver_uf_completude' AS check_name, 'completeness' AS kind, 'silver_states' AS source_table, 'taxa_alfabetizacao' AS column_name, count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM silver_uf
UNION ALL SELECT 'silver_municipio_completude' AS check_name, 'completeness' AS kind, 'silver_municipalities' AS source_table, 'ano' AS column_name, count(*) FILTER (WHERE ano IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE ano IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM silver_mun
UNION ALL SELECT 'silver_municipio_completude' AS check_name, 'completeness' AS kind, 'silver_municipalities' AS source_table, 'id_municipio' AS column_name, count(*) FILTER (WHERE id_municipio IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE id_municipio IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM silver_mun
UNION ALL SELECT 'silver_municipio_completude' AS check_name, 'completeness' AS kind, 'silver_municipalities' AS source_table, 'rede' AS column_name, count(*) FILTER (WHERE rede IS NULL) AS violations, (round_even((CAST(count(*) FILTER (WHERE rede IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM silver_mun
UNION ALL SELECT 'silver_municipio_completude' AS check_name, 'completeness' AS kind, 'silver_municipalities' AS source_table, 'taxa_alfabetizacao' AS column_name, count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS violations, (round_even((CAST(count(*) FILTER (WHERE (taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao))) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 + 0.0) AS percent, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST([] AS VARCHAR[]) AS examples
FROM silver_mun
UNION ALL SELECT 'integridade_municipio_meta', 'references', 'municipal_results', 'id_municipio', count(*), NULL, NULL, NULL, CASE WHEN count(*) BETWEEN 1 AND 5 THEN list_sort(list(k)) ELSE CAST([] AS VARCHAR[]) END
FROM (SELECT DISTINCT CAST(id_municipio AS VARCHAR) AS k
FROM municipal_results r
WHERE NOT EXISTS (SELECT 1
FROM municipal_targets t
WHERE CAST(t.id_municipio AS VARCHAR) IS NOT DISTINCT FROM CAST(r.id_municipio AS VARCHAR))) o)
SELECT check_name, kind, source_table, CAST(sum(violations) AS BIGINT) AS violations, bool_and(violations = 0) AS passed
FROM rows
GROUP BY check_name, kind, source_table)
SELECT 'QualidadeChecksTotal' AS metric_name, CAST(count(*) AS DOUBLE) AS value, 'Count' AS unit
FROM v
UNION ALL SELECT 'QualidadeChecksFalhos', CAST(count(*) FILTER (WHERE NOT passed) AS DOUBLE), 'Count'
FROM v
UNION ALL SELECT 'QualidadeTaxaSucesso', coalesce(CAST(count(*) FILTER (WHERE passed) AS DOUBLE) / nullif(count(*), 0) * 100, 0.0), 'Percent'
FROM v
