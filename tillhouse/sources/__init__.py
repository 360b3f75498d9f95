"""Data sources and sinks: landed feeds, CSV files and catalog tables."""
