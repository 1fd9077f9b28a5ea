"""Table- and column-level lineage capture, and analysis of the resulting graph."""
