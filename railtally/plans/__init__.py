"""Queries of (spark, data folder) and the report jobs built from the operators."""
