"""Cohort reports and source tables for the hospital overview charts."""
