"""Descriptive analytics built on the time series and data marts."""
