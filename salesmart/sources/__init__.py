"""Reading the operational tables (Parquet, catalog, JDBC) and landing one copy of them."""
