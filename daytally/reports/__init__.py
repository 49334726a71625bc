"""Spending reports over clean transactions and serving totals."""
