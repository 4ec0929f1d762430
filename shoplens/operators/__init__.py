"""Operators: analytics, data-quality checks, the management report, identity and synthesis."""
