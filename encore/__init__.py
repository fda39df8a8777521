"""encore: patron feature engineering and purchase-propensity modelling on Spark.

The library turns six raw tables of a concert society (labelled accounts,
account attributes, season subscriptions, single-ticket orders, the concert
catalogue and a postal-code reference) into one model-ready, all-numeric row
per labelled account, and compares logistic regression with gradient-boosted
trees by k-fold cross-validation.  Everything is expressed as DataFrame
transformations and Spark ML estimators so the same code runs on a laptop and
on a cluster.

Layout:

* ``encore.sources``   reading and writing the tables (Parquet and CSV)
* ``encore.functions`` column expressions (postal-code cleaning, lenient
  number parsing, flags)
* ``encore.operators`` DataFrame operators (summaries, joins, fills,
  frequency encoding, profiling, folds, models)
* ``encore.plans``     the feature-building stages and the runnable jobs
* ``encore.streaming`` incremental versions of the summaries and the table
  refresh
"""

__version__ = "0.1.0"
