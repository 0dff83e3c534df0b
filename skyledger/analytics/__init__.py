"""Audits, data quality checks and analyses of the weather tables, implemented as DataFrame transformations."""
