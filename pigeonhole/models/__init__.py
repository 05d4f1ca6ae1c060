"""Prediction and scoring models trained on historical mail data."""
