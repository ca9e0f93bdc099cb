"""Peer-review learning analytics on Spark: load, validate, update and report on school tables."""

from peerlytics.sources.tables import SchoolTables, create_tables, load_tables

__all__ = ["SchoolTables", "create_tables", "load_tables"]
