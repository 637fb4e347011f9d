"""Structured Streaming jobs that keep tables up to date. They accept arbitrarily late data, so none uses a watermark."""
