"""Whole jobs over a folder of input tables.

Each function takes ``(spark, folder)``: the folder holds the input tables as
``<name>.parquet`` (see ``basketlens.tables``). Jobs that need somewhere to
write (sinks, checkpoints, model stores) use a fresh folder under the
cluster's ``spark.checkpoint.dir``.
"""
