"""Ride-rental analytics on Spark.

Loads ride and pass-purchase feeds, keeps de-duplicated day-partitioned tables,
builds a ride-level mart that spreads each pass's price over its rides, checks
key quality and reports demand, revenue and duration per city and vehicle type.
"""

__all__ = ["session", "schemas"]
