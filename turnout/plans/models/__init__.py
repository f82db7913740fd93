"""Fitted models: regressions, predictions, forecasts and clusters."""
