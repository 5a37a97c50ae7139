"""Forecasts and other models trained on the silver and gold tables."""
