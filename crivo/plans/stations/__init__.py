"""Weather station metadata, change history and proximity analyses."""
