"""Streaming jobs that update stored tables. All accept late data and resume from checkpoints."""
