"""Column functions that work on both batch and streaming DataFrames."""

from pyspark.sql import Column

ColumnOrName = Column | str
