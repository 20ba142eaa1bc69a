"""Readers for raw files, and readers and writers for stored tables."""
