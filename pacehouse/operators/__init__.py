"""Generic, skew-tolerant DataFrame operators with no activity-specific logic."""
