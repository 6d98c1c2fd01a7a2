"""Read input tables and write job outputs."""
