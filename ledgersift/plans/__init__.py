"""Built-in jobs. Each takes a SparkSession and the input data directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A job module's ``*_sql`` counterpart holds equivalent reference queries in
DuckDB SQL, and the tests compare the two.
"""
