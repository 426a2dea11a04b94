"""Readers and writers: input tables, the warehouse, the landing area, pages, JDBC."""

from feedmart.sources.tables import read_input

__all__ = ["read_input"]
