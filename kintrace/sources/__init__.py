"""Readers of site extracts and site settings, and writers of published tables."""

from kintrace.sources.extracts import Database, Extracts, read_extract, read_sites

__all__ = ["Database", "Extracts", "read_extract", "read_sites"]
