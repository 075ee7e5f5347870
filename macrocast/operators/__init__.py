"""Time-series operators over long ``(keys..., period, value)`` or wide panel DataFrames.

Windows always partition by the series keys and order by ``period``; they run
on monthly rows only, so a window partition holds at most one row per calendar
month of one series. Raw, unbounded inputs (quotes, observations, file lines)
are reduced by aggregations with map-side partial aggregation instead.
"""
