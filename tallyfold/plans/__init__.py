"""Batch jobs for activity counts, the people registry and the sales ledger."""
