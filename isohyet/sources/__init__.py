"""Input readers (Parquet tables, CSV deliveries, shapefile layers) and output writers."""
