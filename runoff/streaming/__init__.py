"""Structured Streaming jobs that keep stored cells, filings and triangles current."""
