"""Jobs that apply operators to the tables in a data directory.

Every job is a function ``(spark, data_dir, settings=DEFAULTS)`` that returns a DataFrame. Most
have an accompanying ``.sql`` file with a simple DuckDB reference query. The tests compare each
job's output with the result of that query.
"""
