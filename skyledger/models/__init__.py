"""Forecasting, estimation and scoring models trained on the weather observations."""
