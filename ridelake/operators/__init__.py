"""Reusable table operators: staging, upsert, history, checks and analytics helpers."""
