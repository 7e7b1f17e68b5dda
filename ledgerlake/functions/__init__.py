"""Column expressions: status tests, charge codes, rounding, dates and text parsing.

See :mod:`ledgerlake.functions.columns`.
"""
