"""Data governance jobs for Apache Spark: access control, lineage, storage locations and audit logs."""

from tablewarden.session import build_session
from tablewarden.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
