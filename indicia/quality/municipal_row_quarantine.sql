-- municipal_row_quarantine: reference result in DuckDB SQL over the input tables, used to test the Spark query.
WITH plain AS (SELECT ano, id_municipio, CASE WHEN NOT isnan(rede) THEN rede END AS rede, nome_municipio, CASE WHEN NOT isnan(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN NOT isnan(media_portugues) THEN media_portugues END AS media_portugues, CASE WHEN NOT isnan(proporcao_aluno_nivel_0) THEN proporcao_aluno_nivel_0 END AS proporcao_aluno_nivel_0, CASE WHEN NOT isnan(proporcao_aluno_nivel_1) THEN proporcao_aluno_nivel_1 END AS proporcao_aluno_nivel_1, CASE WHEN NOT isnan(proporcao_aluno_nivel_2) THEN proporcao_aluno_nivel_2 END AS proporcao_aluno_nivel_2, CASE WHEN NOT isnan(proporcao_aluno_nivel_3) THEN proporcao_aluno_nivel_3 END AS proporcao_aluno_nivel_3, CASE WHEN NOT isnan(proporcao_aluno_nivel_4) THEN proporcao_aluno_nivel_4 END AS proporcao_aluno_nivel_4, CASE WHEN NOT isnan(proporcao_aluno_nivel_5) THEN proporcao_aluno_nivel_5 END AS proporcao_aluno_nivel_5, CASE WHEN NOT isnan(proporcao_aluno_nivel_6) THEN proporcao_aluno_nivel_6 END AS proporcao_aluno_nivel_6, CASE WHEN NOT isnan(proporcao_aluno_nivel_7) THEN proporcao_aluno_nivel_7 END AS proporcao_aluno_nivel_7, CASE WHEN NOT isnan(proporcao_aluno_nivel_8) THEN proporcao_aluno_nivel_8 END AS proporcao_aluno_nivel_8 FROM municipal_results),
r AS (SELECT *, count(*) AS copies FROM plain GROUP BY ALL),
k AS (SELECT *, count(*) OVER (PARTITION BY ano, id_municipio, rede) AS alike FROM r),
judged AS (SELECT *, list_filter([
    CASE WHEN rede IS NULL OR taxa_alfabetizacao IS NULL THEN 'completude' END,
    CASE WHEN alike > 1 THEN 'duplicidade' END,
    CASE WHEN taxa_alfabetizacao < 0 OR taxa_alfabetizacao > 100 OR media_portugues < 500 OR media_portugues > 1000
         THEN 'consistencia' END], lambda x: x IS NOT NULL) AS reasons FROM k)
SELECT ano, id_municipio, rede, nome_municipio, taxa_alfabetizacao, media_portugues, reasons, copies
FROM judged
WHERE len(reasons) > 0
