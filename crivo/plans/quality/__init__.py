"""Data quality audits that find job-failing values and cleaning losses in the raw datasets."""
