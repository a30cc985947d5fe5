"""Declared input schemas, readers and writers."""

from gavel.sources.readers import AuctionTables, read_jdbc, read_table
from gavel.sources.schemas import SCHEMAS

__all__ = ["AuctionTables", "SCHEMAS", "read_jdbc", "read_table"]
