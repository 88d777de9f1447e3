"""Business reports, spreadsheet ingestion and return analytics on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, and ``sources``
readers and writers. ``plans`` and ``streaming`` combine them into batch and incremental jobs. Each
layer depends only on those listed before it, plus ``runtime`` for cluster utilities.
"""
