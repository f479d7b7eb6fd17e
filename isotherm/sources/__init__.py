"""I/O for landed tables, CSV files, stored tables and the forecast service."""
