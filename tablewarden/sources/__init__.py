"""Readers and writers for input tables, JSON directories, and the stored tables that jobs maintain."""
