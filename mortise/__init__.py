"""Mortise: validated loads, change propagation, reports and search as Spark jobs.

Jobs are defined in :mod:`mortise.plans` and :mod:`mortise.streaming`. They are built from the
DataFrame operators in :mod:`mortise.operators`, following the rules in :mod:`mortise.schemas`.
"""

from mortise.operators.inserts import ConstraintViolation, insert_rows
from mortise.session import build_session
from mortise.sources.source import Source
from mortise.sources.store import Store

__all__ = ["ConstraintViolation", "Source", "Store", "build_session", "insert_rows"]
