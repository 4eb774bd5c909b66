"""Bedside readings and lab results, reshaped into time series and model features."""
