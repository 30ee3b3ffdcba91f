-- clean_municipal_results: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT DISTINCT CAST(ano AS BIGINT) AS ano, CAST(id_municipio AS VARCHAR) AS id_municipio, CASE CASE WHEN rede = floor(rede) THEN CAST(CAST(rede AS BIGINT) AS VARCHAR) ELSE CAST(rede AS VARCHAR) END WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CASE WHEN rede = floor(rede) THEN CAST(CAST(rede AS BIGINT) AS VARCHAR) ELSE CAST(rede AS VARCHAR) END END AS rede, nome_municipio, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN NOT isnan(media_portugues) THEN media_portugues END AS media_portugues, CASE WHEN proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0) THEN 0.0 ELSE proporcao_aluno_nivel_0 END AS proporcao_aluno_nivel_0, CASE WHEN proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1) THEN 0.0 ELSE proporcao_aluno_nivel_1 END AS proporcao_aluno_nivel_1, CASE WHEN proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2) THEN 0.0 ELSE proporcao_aluno_nivel_2 END AS proporcao_aluno_nivel_2, CASE WHEN proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3) THEN 0.0 ELSE proporcao_aluno_nivel_3 END AS proporcao_aluno_nivel_3, CASE WHEN proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4) THEN 0.0 ELSE proporcao_aluno_nivel_4 END AS proporcao_aluno_nivel_4, CASE WHEN proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5) THEN 0.0 ELSE proporcao_aluno_nivel_5 END AS proporcao_aluno_nivel_5, CASE WHEN proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6) THEN 0.0 ELSE proporcao_aluno_nivel_6 END AS proporcao_aluno_nivel_6, CASE WHEN proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7) THEN 0.0 ELSE proporcao_aluno_nivel_7 END AS proporcao_aluno_nivel_7, CASE WHEN proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8) THEN 0.0 ELSE proporcao_aluno_nivel_8 END AS proporcao_aluno_nivel_8
FROM municipal_results
