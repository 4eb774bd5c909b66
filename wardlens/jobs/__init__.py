"""Batch jobs that read a folder of hospital tables and write their results."""
