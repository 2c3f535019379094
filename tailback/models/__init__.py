"""Forecasting, clustering, association rule and anomaly detection models trained on the archives."""
