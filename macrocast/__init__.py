"""macrocast: monthly macro-economic series preparation and forecasting on Spark.

The package turns raw dated observations (market quotes, statistical payloads,
landed CSV files, revised observation stores) into aligned monthly panels,
derives lag / rolling / calendar features, fits per-market linear, kernel-free
SVR, tree and stacked models with chronological validation, and produces the
metric and report tables that sit behind a forecasting dashboard.

Every operator takes and returns Spark DataFrames; nothing is collected to the
driver except model parameters whose size is bounded by the number of
features.
"""

from macrocast.config import CORE_SERIES, session_defaults

__all__ = ["CORE_SERIES", "session_defaults"]
