"""Writers for Parquet tables and products, named text files, reports and upserted tables."""
