"""Runnable jobs: each reads named tables from a folder and returns its result as a DataFrame."""
