"""Ready-to-run batch jobs. Each takes a Spark session and the input table directory, and returns its result.

Jobs that write tables also take `warehouse_dir`. Pass the same directory again to resume or refresh;
if it is omitted, each run uses a new directory under `spark.checkpoint.dir`.
"""
