"""End-to-end jobs: read input tables, write layers, return the resulting DataFrame."""
