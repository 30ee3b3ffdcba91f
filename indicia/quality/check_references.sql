-- check_references: reference result in DuckDB SQL over the input tables, used to test the Spark query.
WITH o AS (SELECT DISTINCT CAST(id_municipio AS VARCHAR) AS k
FROM municipal_results r
WHERE NOT EXISTS (SELECT 1
FROM municipal_targets t
WHERE CAST(t.id_municipio AS VARCHAR) IS NOT DISTINCT FROM CAST(r.id_municipio AS VARCHAR)))
SELECT 'integridade_municipio_meta' AS check_name, 'id_municipio' AS column_name, count(*) AS violations, CASE WHEN count(*) BETWEEN 1 AND 5 THEN list_sort(list(k)) ELSE CAST([] AS VARCHAR[]) END AS examples, count(*) = 0 AS passed
FROM o
