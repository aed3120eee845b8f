"""A retail data warehouse on Spark that cleans raw shop exports and builds a star schema and reports."""

__version__ = "0.1.0"
