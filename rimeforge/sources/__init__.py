"""I/O for delimited files, Parquet tables, releases and scratch space."""
