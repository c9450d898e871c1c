"""Data quality checks for records that the streaming jobs drop, miss or mislabel."""
