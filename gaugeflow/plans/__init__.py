"""Named queries: functions of (spark, data_dir), where `data_dir` contains the input tables.

A query that wraps a job runs it in a new directory under `spark.checkpoint.dir` and returns the job's
output. Each query module has a matching `<module>_sql.py` with a simple, independent reference
implementation in DuckDB SQL, which the tests compare the query results against.
"""
