"""Reading the input tables, the Parquet table store, snapshots and JDBC copies."""
