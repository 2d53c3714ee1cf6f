"""Structured Streaming jobs that keep ledger tables current from arriving exports."""
