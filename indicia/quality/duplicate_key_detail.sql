-- duplicate_key_detail: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT 'uf_results' AS source_table, CAST(ano AS BIGINT) AS ano, sigla_uf AS entity, CAST(rede AS VARCHAR) AS rede_raw, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT ano, sigla_uf, rede, taxa_alfabetizacao, media_portugues, proporcao_aluno_nivel_0, proporcao_aluno_nivel_1, proporcao_aluno_nivel_2, proporcao_aluno_nivel_3, proporcao_aluno_nivel_4, proporcao_aluno_nivel_5, proporcao_aluno_nivel_6, proporcao_aluno_nivel_7, proporcao_aluno_nivel_8, count(*) AS n
FROM uf_results
GROUP BY ALL) g
GROUP BY ano, sigla_uf, rede HAVING sum(n) >= 2
UNION ALL SELECT 'uf_targets' AS source_table, CAST(ano AS BIGINT) AS ano, sigla_uf AS entity, CAST(rede AS VARCHAR) AS rede_raw, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT ano, sigla_uf, rede, taxa_alfabetizacao, meta_alfabetizacao_2024, meta_alfabetizacao_2025, meta_alfabetizacao_2026, meta_alfabetizacao_2027, meta_alfabetizacao_2028, meta_alfabetizacao_2029, meta_alfabetizacao_2030, percentual_participacao, count(*) AS n
FROM uf_targets
GROUP BY ALL) g
GROUP BY ano, sigla_uf, rede HAVING sum(n) >= 2
UNION ALL SELECT 'municipal_results' AS source_table, CAST(ano AS BIGINT) AS ano, CAST(id_municipio AS VARCHAR) AS entity, CASE WHEN rede = floor(rede) THEN CAST(CAST(rede AS BIGINT) AS VARCHAR) ELSE CAST(rede AS VARCHAR) END AS rede_raw, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT ano, id_municipio, rede, nome_municipio, taxa_alfabetizacao, media_portugues, proporcao_aluno_nivel_0, proporcao_aluno_nivel_1, proporcao_aluno_nivel_2, proporcao_aluno_nivel_3, proporcao_aluno_nivel_4, proporcao_aluno_nivel_5, proporcao_aluno_nivel_6, proporcao_aluno_nivel_7, proporcao_aluno_nivel_8, count(*) AS n
FROM municipal_results
GROUP BY ALL) g
GROUP BY ano, id_municipio, rede HAVING sum(n) >= 2
UNION ALL SELECT 'municipal_targets' AS source_table, CAST(ano AS BIGINT) AS ano, CAST(id_municipio AS VARCHAR) AS entity, CAST(rede AS VARCHAR) AS rede_raw, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT ano, id_municipio, rede, taxa_alfabetizacao, nivel_alfabetizacao, meta_alfabetizacao_2024, meta_alfabetizacao_2025, meta_alfabetizacao_2026, meta_alfabetizacao_2027, meta_alfabetizacao_2028, meta_alfabetizacao_2029, meta_alfabetizacao_2030, percentual_participacao, count(*) AS n
FROM municipal_targets
GROUP BY ALL) g
GROUP BY ano, id_municipio, rede HAVING sum(n) >= 2
