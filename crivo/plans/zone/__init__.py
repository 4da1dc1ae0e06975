"""Refresh the datasets of the trusted zone and publish them as tables."""
