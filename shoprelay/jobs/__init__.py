"""Batch jobs that write data: syncs, rebuilds, repairs and change log maintenance."""
