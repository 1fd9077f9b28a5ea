"""Query plan analysis for DataFrames: size estimation and column lineage."""
