"""Estimation, forecasting and clustering models. All random sampling uses fixed seeds."""
