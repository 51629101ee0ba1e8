"""End-to-end jobs. Each reads a directory of tables, writes to an output directory and returns its main result.

If no output directory is given, the job creates one under ``spark.checkpoint.dir``.
"""
