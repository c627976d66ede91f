"""Structured Streaming building blocks: feeds, restartable runs and windows with arrival-time watermarks."""
