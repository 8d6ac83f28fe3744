"""Card-payment fraud analytics on Apache Spark.

``plans`` and ``streaming`` contain the jobs. They are built from ``operators`` (DataFrame
transformations), ``functions`` (Column expressions), ``models`` and ``sources`` (table I/O).
"""
