"""Readers and writers: input tables, Parquet stages, warehouse tables, JDBC and catalog."""
