"""Readers and writers: stored tables, captured pages, lookups, seed exports and the listing store."""
