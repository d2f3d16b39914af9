"""Readers, writers and fetchers of the stored tables and remote services."""
