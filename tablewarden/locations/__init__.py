"""Resolve files and paths to registered external locations and check access permissions."""
