"""Predefined queries, each taking a SparkSession and a folder of hospital tables."""
