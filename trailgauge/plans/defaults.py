"""Default site and reporting period parameters for the built-in queries."""

OWN_HOST = "www.velmuboard.example"
# Path prefixes of the conversion funnel steps, from browsing to posting.
FUNNEL_STEPS = ("/board-", "/thread-", "/post.php")
ERASED_SUBSCRIBERS = "001010000000000,001010000007919"

DWELL_DATE = "2024-03-12"
TIMEPOINTS = "09-17-24"
RUSH_HOUR_TIMEPOINTS = "07-09-17-24"

# Train/test split: models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = "2024-03-11"
DRIFT_SPLIT = "2024-02-26"

# Arrival-time boundaries between consecutive deliveries.
LOG_DELIVERY_CUTOFFS = ("2024-03-04", "2024-03-11")
SIGNAL_DELIVERY_CUTOFF = "2024-03-12"
VISIT_DELIVERY_CUTOFF = "2024-03-04"
