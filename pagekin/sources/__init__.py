"""Readers for the wiki data, and readers and writers for job outputs."""
