"""Idempotent batch jobs that keep a store's tables up to date."""
