"""Streaming versions of the cleaning, parsing and running-activity jobs."""
