-- clean_municipal_targets: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT DISTINCT CAST(ano AS BIGINT) AS ano, CAST(id_municipio AS VARCHAR) AS id_municipio, CASE CAST(rede AS VARCHAR) WHEN '0' THEN 'Nao Identificada' WHEN '2' THEN 'Municipal' WHEN '3' THEN 'Estadual' WHEN '5' THEN 'Total' WHEN 'Pública' THEN 'Publica' ELSE CAST(rede AS VARCHAR) END AS rede, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN NOT isnan(nivel_alfabetizacao) THEN nivel_alfabetizacao END AS nivel_alfabetizacao, CASE WHEN NOT isnan(meta_alfabetizacao_2024) THEN meta_alfabetizacao_2024 END AS meta_alfabetizacao_2024, CASE WHEN NOT isnan(meta_alfabetizacao_2025) THEN meta_alfabetizacao_2025 END AS meta_alfabetizacao_2025, CASE WHEN NOT isnan(meta_alfabetizacao_2026) THEN meta_alfabetizacao_2026 END AS meta_alfabetizacao_2026, CASE WHEN NOT isnan(meta_alfabetizacao_2027) THEN meta_alfabetizacao_2027 END AS meta_alfabetizacao_2027, CASE WHEN NOT isnan(meta_alfabetizacao_2028) THEN meta_alfabetizacao_2028 END AS meta_alfabetizacao_2028, CASE WHEN NOT isnan(meta_alfabetizacao_2029) THEN meta_alfabetizacao_2029 END AS meta_alfabetizacao_2029, CASE WHEN NOT isnan(meta_alfabetizacao_2030) THEN meta_alfabetizacao_2030 END AS meta_alfabetizacao_2030, CASE WHEN NOT isnan(percentual_participacao) THEN percentual_participacao END AS percentual_participacao
FROM municipal_targets
