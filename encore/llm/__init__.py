"""Operators for preparing language-model training corpora on Spark.

Each module holds one operator with its own general interface; ``jobs`` runs
them over a folder of tables.  Text work happens in Arrow batches inside
tasks, everything that brings rows together is a Spark join or aggregation.
"""
