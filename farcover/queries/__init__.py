"""Ready-made jobs over a folder of source tables.

Every function here takes ``(spark, tables_dir)``: it reads the tables it needs
from ``tables_dir`` (``<name>.parquet`` files), runs one job with the
parameters it documents, and returns the result as a DataFrame.  Jobs that
write tables put them in a fresh folder under ``farcover.output.dir`` (by
default under the cluster's ``spark.checkpoint.dir``).
"""
