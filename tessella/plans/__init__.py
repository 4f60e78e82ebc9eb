"""Named end-to-end jobs. Each takes ``(spark, root)``, where ``root`` is a folder of
Parquet tables (``<root>/<table>.parquet``), and returns a DataFrame.

Jobs that store tables write them below ``tessella.session.dataset_workspace``.
"""
