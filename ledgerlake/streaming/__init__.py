"""Structured Streaming jobs: balances kept up to date while ledger lines arrive."""
