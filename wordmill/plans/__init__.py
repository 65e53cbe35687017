"""Named jobs over a folder of Parquet tables.

Every job takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns a lazy DataFrame (jobs whose
purpose is to write output write it below ``spark.checkpoint.dir`` and
return what they wrote).
"""
