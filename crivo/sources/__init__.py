"""Readers and writers: CSV dialects, station files, archive tables and stored tables."""
