"""Batch jobs.

Every job takes a Spark session and an input directory, and returns its result as a DataFrame. Jobs
that write take an output directory as their third argument (see :class:`mortise.Store`). All other
parameters are keyword arguments with defaults.
"""
