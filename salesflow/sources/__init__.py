"""Readers that turn landed files and fetched API responses into record tables."""
