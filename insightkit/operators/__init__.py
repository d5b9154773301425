"""Reusable DataFrame operators composed from Spark's relational primitives."""
