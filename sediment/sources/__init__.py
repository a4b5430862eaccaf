"""Readers for landed CSV files, input tables and forecast file drops."""
