"""I/O for CSV exports, stored tables and scratch space."""
