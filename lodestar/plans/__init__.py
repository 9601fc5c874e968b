"""Whole jobs: each function takes a session and the folder holding the input
tables (``<name>.parquet``), runs one analysis and returns its result frame.
Jobs that publish tables write them under a fresh run folder inside the
shared folder named by ``spark.checkpoint.dir`` (see :mod:`lodestar.workspace`)."""
