"""Reusable DataFrame-to-DataFrame transformations."""
