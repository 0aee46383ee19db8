"""Replay of a log of inserts, updates, deletes and key changes with serial semantics.

The replay is a fixed-point iteration that starts from an estimate of every step's outcome. Prefix
scans derive each step's state from the *earlier* outcomes: the id it is allocated, which rows own
the keys it reads, and how many children its row has. All steps are re-evaluated against that state
until no outcome changes. An outcome depends only on earlier ones, so the only fixed point is the
result of a serial replay, and every initial estimate converges to it.

* :mod:`.cells` builds identifiers for rows and for their ids and unique key values.
* :mod:`.census` reduces the stored tables to a snapshot of the rows relevant to the log.
* :mod:`.timelines` derives key ownership and child counts from an estimate.
* :mod:`.stretches` resolves key conflicts between steps within a single iteration.
* :mod:`.replay` runs the iterations and applies the result to the tables.

:mod:`mortise.operators.key_log` is the counterpart for tables that violate their constraints.
"""
