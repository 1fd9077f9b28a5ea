"""Data generation, loading, quality checks and exports for the protected customer table."""
