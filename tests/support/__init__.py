"""Shared test helpers and synthetic data."""
