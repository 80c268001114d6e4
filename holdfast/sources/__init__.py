"""Read input tables and persist job outputs."""
