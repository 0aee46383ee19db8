"""Structured Streaming jobs.

Each call processes the files added to the input folder since the last call with the same output
folder, and returns the cumulative result. Late rows are never dropped, so there are no watermarks,
and streaming state is kept on disk.
"""
