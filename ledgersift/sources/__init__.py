"""Readers and writers for input tables, CSV files, model bundles and result files."""
