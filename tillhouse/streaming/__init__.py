"""Structured Streaming jobs.

Each ``start_*`` function starts one restartable job. The functions in ``replays`` run these jobs
over a directory of bounded input and return the stored output.
"""
