"""Batch jobs: each reads its inputs from storage, applies operators and publishes its outputs."""
