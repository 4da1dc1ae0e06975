"""Individual job steps as standalone queries, for inspecting their effect on archived data."""
