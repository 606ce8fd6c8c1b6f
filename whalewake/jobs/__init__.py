"""Batch jobs for the transfer store and the risk model. Each is safe to interrupt and rerun."""
