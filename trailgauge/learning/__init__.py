"""ML models. Each module trains, applies and evaluates one model; ``jobs.learning`` persists and runs them.

Floating-point sums depend on task completion order, so fitted parameters are rounded to ``ROUNDING_DIGITS`` decimal
places to keep the output deterministic.
"""

ROUNDING_DIGITS = 5
