"""Root cause analysis and warehouse data quality checks for failed reconciliations."""
