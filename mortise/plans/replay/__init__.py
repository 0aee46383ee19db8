"""Replay the full log of mixed write operations against the three databases."""
