"""Weather pipeline: aggregates raw station readings into labelled days and analyses both."""
