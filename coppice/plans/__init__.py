"""Job entry points. Each takes a Spark session and the input table directory, and returns a DataFrame.

Jobs that persist results also take an ``output`` directory. Rerunning with the same directory reuses its
completed results; if it is omitted, they use a new directory under ``spark.checkpoint.dir``.
"""
