"""Job entry points. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs with an ``output_dir`` parameter also publish datasets there (see ``storage.datasets``). It
defaults to a temporary directory under ``spark.checkpoint.dir`` that exists for the lifetime of
the application.
"""
