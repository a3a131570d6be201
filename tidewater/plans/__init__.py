"""Jobs and reports. Each public job takes ``(spark, data_dir, ...)``.

``data_dir`` is the folder holding the source tables as ``<name>.parquet``; the
remaining keyword arguments are the run parameters, with defaults that describe
a sample run over the January-March span of the sources.
"""
