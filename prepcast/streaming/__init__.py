"""Structured Streaming jobs over the live order feed and the prediction log."""
