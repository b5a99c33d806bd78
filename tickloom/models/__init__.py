"""Spark ML models trained on bars and trades."""
