"""Schema definitions, and readers and writers for Parquet, CSV and GeoJSON."""
