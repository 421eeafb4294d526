"""Retail order-line analytics on Spark.

The package turns raw export lines of an office-goods seller into typed clean
lines, loads them into a six-table star schema with key and column checks, and
answers the business questions asked of that star (regions, products,
categories, discounts, months, segments, shipping modes) plus a set of
profiling, integrity and analysis jobs.  Every job is a lazy DataFrame plan
made of built-in Spark expressions, so Catalyst and adaptive execution decide
the physical strategy and the same code runs on a laptop or a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
