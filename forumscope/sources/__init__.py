"""I/O for tables, CSV files, dump chunks, stores and web sources."""
