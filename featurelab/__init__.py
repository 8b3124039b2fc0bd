"""featurelab: feature engineering, predictor screening and model comparison on Spark.

Every public function takes and returns DataFrames (or fitted ``pyspark.ml``
stages).  Column names are parameters; nothing is tied to one data set.  The
``plans`` package binds the generic operators to the baseball, passenger, car
and flower tables and exposes one job per question the library answers.
"""

__version__ = "0.1.0"
