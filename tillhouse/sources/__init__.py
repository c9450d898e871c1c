"""Warehouse input sources, with support for batch and streaming reads."""
