"""Audit reports on data quality and the effects of cleaning."""
