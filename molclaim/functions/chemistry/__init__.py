"""Per-molecule chemistry routines used by Python tasks.

Nothing here is public API. Operations on more than one molecule or pair
(grouping, indexing, joining, ranking) run in Spark and live in ``molclaim.operators``.
"""
