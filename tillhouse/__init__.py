"""A real-time warehouse for an online shop, built on Spark DataFrames and Structured Streaming."""
