"""Build, validate, maintain and analyse rhyme dictionaries with Apache Spark.

The packages are layered, and each depends only on those listed before it:

- ``functions``: column expressions.
- ``sources``: delimited files, Parquet tables, published releases and scratch space.
- ``operators``: generic DataFrame transformations with caller-supplied column names.
- ``plans``: dictionary jobs that turn DataFrames into a DataFrame or a published release.
- ``streaming``: Structured Streaming jobs.
- ``queries``: every job exposed as a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
