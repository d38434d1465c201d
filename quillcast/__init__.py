"""quillcast: forecasting, profiling and classification of many series at once, on Spark.

Every function takes and returns Spark DataFrames. Series operators take ``keys`` so one call
handles a whole table of series; numeric model fitting runs inside grouped pandas functions on
the executors, one series per group, while everything relational stays in Spark SQL.
"""

__version__ = "0.1.0"
