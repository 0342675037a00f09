"""Courier billing on Spark: price parcels from a rate card and maintain the revenue fact table."""

from ratewright.sources.tables import Tables

__all__ = ["Tables"]
