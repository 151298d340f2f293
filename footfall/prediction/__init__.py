"""Forecasting and estimation models trained on historical usage, with holdout periods for evaluation."""
