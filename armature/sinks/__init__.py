"""Writers: stored tables, CSV exports and named views."""

from armature.sinks.tables import Warehouse, create_table, materialize, publish_view, write_table
from armature.sinks.csv import export_csv

__all__ = ["Warehouse", "create_table", "export_csv", "materialize", "publish_view", "write_table"]
