"""Runnable queries and jobs: each reads the input tables and returns a DataFrame."""
