"""tasador: distributed cleaning, profiling, feature engineering and price models for
property listings, written on Spark DataFrames and MLlib.

Layout:

* ``sources``   - reading listing tables and raw CSV exports, writing result tables
* ``functions`` - column expressions: portable hashing, dates, text, exact quantiles
* ``operators`` - reusable DataFrame -> DataFrame steps (cleaning, profiling, encoders,
                  metrics, linear and tree models, nearest neighbours, ensembles)
* ``plans``     - end-to-end jobs over a folder of listing tables; each takes
                  ``(spark, folder)`` and returns a DataFrame
* ``streaming`` - scoring listings that arrive as files, with fitted state reused
"""

__version__ = "0.1.0"
