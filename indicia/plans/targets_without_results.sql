-- targets_without_results: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT CAST(t.id_municipio AS VARCHAR) AS id_municipio, substr(CAST(t.id_municipio AS VARCHAR), 1, 2) AS cod_uf, count(*) AS target_rows
FROM municipal_targets t
WHERE NOT EXISTS (SELECT 1
FROM municipal_results r
WHERE CAST(r.id_municipio AS VARCHAR) IS NOT DISTINCT FROM CAST(t.id_municipio AS VARCHAR))
GROUP BY 1, 2
