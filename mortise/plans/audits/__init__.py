"""Read-only data quality audits of the landed tables, with one job per rule type."""
