"""Reading and writing the input tables and the feature table.

* ``encore.sources.schemas`` declared schemas and missing-value tokens
* ``encore.sources.tables``  typed reading (``ingest``, ``load_tables``)
* ``encore.sources.csv``     comma-separated text sources and sinks
"""
