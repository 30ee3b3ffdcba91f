-- snapshot_write: reference result in DuckDB SQL over the input tables, used to test the Spark query.
SELECT * FROM municipal_results
