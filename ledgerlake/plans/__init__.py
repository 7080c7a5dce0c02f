"""Ready-made jobs.

Each job takes ``(spark, data_dir)``, reads the Parquet tables it needs from
``data_dir`` (``<data_dir>/<table>.parquet``) and returns a lazy DataFrame.
Jobs that must write first do so under the session's shared checkpoint
folder and return what they read back.
"""
