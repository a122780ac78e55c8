"""Enriched summary reports of rail ticket validations, built on Spark DataFrames.

Read delimited files against a declared schema, drop malformed rows
predictably, total a measure per station, add details from a dimension file,
from a stored registry or from batched HTTP lookups run on the executors,
flatten nested JSON replies, and write the sorted result as CSV or text.
"""

__version__ = "0.1.0"
