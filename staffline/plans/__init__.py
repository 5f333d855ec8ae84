"""Curated datasets, metric views and reports built from the HR extracts."""
