"""Spark jobs for back-office ERP data.

Travel-advance statements and balances, treasury payment lists, expense
allocations by work order and cost centre, staff rosters, the cleaning and
consolidation of raw cost-order worksheets, and checked read-only queries.

Every job is a function from DataFrames to a DataFrame; ``run_*`` functions
in :mod:`ledgerlake.plans` read the source tables from a folder and call them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
