"""Composed jobs: each ``run_*`` function reads a folder of input tables and returns a DataFrame."""
