"""Reports on delivery performance.

Arguments named ``deliveries`` or ``orders`` hold the valid events of a raw log; ``raw_deliveries``
and ``raw_orders`` hold the unfiltered logs. String comparisons are exact unless a report states
that ID matching is case- and accent-insensitive.
"""
