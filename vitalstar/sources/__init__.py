"""Data sources and sinks: Parquet folders, spreadsheets and databases."""
