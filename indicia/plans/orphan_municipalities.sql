-- orphan_municipalities: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT CAST(r.id_municipio AS VARCHAR) AS id_municipio, substr(CAST(r.id_municipio AS VARCHAR), 1, 2) AS cod_uf, count(*) AS result_rows
FROM municipal_results r
WHERE NOT EXISTS (SELECT 1
FROM municipal_targets t
WHERE CAST(t.id_municipio AS VARCHAR) IS NOT DISTINCT FROM CAST(r.id_municipio AS VARCHAR))
GROUP BY 1, 2
