"""Spark jobs for a purchase-based prize draw: tickets, retailers and their stock."""

__version__ = "0.1.0"
