"""Graph analytics and machine learning models for the shop's traffic and orders."""

from datetime import date

# Default train/test split: models train on earlier days and are applied from this date onward.
DEFAULT_CUTOFF = date(2024, 3, 1)
