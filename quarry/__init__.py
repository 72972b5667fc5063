"""quarry: a PySpark library for everyday analytics work at scale.

Every operator is a function from DataFrames to a DataFrame, built on Spark
SQL, MLlib and Structured Streaming.  Sub-packages:

* ``sources``    typed table loading, file scans and sinks
* ``functions``  Column helpers (text, dates, arrays, distributions)
* ``operators``  reusable relational, statistical, modelling and text operators
* ``plans``      end-to-end jobs over a folder of tables (reports, models, ...)
* ``streaming``  stateful Structured Streaming jobs
"""

__version__ = "0.1.0"
