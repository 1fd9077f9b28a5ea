"""Audit log processing: bronze and per-service tables, table maintenance, and user activity reports."""
