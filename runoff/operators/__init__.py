"""Relational steps of the triangle, each a DataFrame-to-DataFrame function."""
