"""Structured Streaming jobs: the clean curve table maintained from a stream
of deliveries, and scoring of curve deliveries and images as they arrive."""
