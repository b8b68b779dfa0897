"""Refund state persisted between runs: the sale each line references, and which are counted."""
