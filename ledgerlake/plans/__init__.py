"""End-to-end jobs: ledger, treasury, expenses, staff, cost orders, questions, snapshots."""
