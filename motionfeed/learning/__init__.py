"""Clustering and activity recognition on motion windows."""
