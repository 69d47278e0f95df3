"""Readers that load Parquet, CSV and spreadsheet files as string-typed DataFrames and track source row order."""
