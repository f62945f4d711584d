"""Ready-made jobs over a folder of survey tables.

Every job takes ``(spark, base)``, where ``base`` is the folder holding the
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""
