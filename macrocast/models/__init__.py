"""Per-market model fitting on Spark.

Linear models (least squares, ridge, lasso and their cross-validated forms)
are fitted from sufficient statistics: one distributed pass sums the cross
products of ``[1, x, y]`` per market and fold, with partial sums formed inside
each task and merged by ``Summarizer.sum``. Only the small ``p x p`` systems
reach the solvers, one market per group, so the cost of a fit does not grow
with the number of rows a market holds in any one task.
"""
