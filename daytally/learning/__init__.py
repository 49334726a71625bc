"""Models trained on transactions and serving table totals."""
