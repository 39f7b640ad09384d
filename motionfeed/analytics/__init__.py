"""Batch analytics for activity, motion and location."""
