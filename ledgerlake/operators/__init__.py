"""Generic DataFrame operators the jobs are built from.

- :mod:`running` running balance per account, split so a huge account stays parallel
- :mod:`keys` latest row per key, parallel row numbers and sequence keys within a document
- :mod:`totals` report totals over the rows a report returns
- :mod:`merge` priority merge of two sources on a key
- :mod:`quantiles` exact interpolated quantiles computed in parallel
"""
