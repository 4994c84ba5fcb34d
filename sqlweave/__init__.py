"""sqlweave: declarative multi-table Spark SQL jobs and click-log / message helpers.

Everything here composes Spark DataFrames. Functions take the caller's
SparkSession (or DataFrames bound to it), return lazy DataFrames, and bring
only small counts to the driver.

Subpackages:

- ``sources``   readers: catalog tables, files, delimited text, tar.gz archives
- ``sinks``     writers: views, console, files, catalog tables, partition replacement
- ``functions`` column expressions: packed fields, payload decoding, text cleaning, map merging
- ``operators`` relational jobs: match flags, set operations, aggregates, hourly series, sampling
- ``plans``     declared tables with variables, column groups, unions and shared steps
- ``streaming`` message-stream sources, sinks and jobs
- ``jobs``      ready-made jobs over the click-log and message tables
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
