"""Job entry points. Each takes a SparkSession and a data directory, and returns a DataFrame.

All jobs accept `settings`. Jobs that write output accept `output_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. Jobs that score dropout risk accept `model_path`, the path
of a trained model, and fall back to the `saved_model` table in the data directory.

Each `*_sql` module holds DuckDB reference queries for the matching job module under the default
settings. The tests compare the job output against these queries.
"""
