"""Validate incoming rows before they are written to a table.

A ``judged`` DataFrame has two validation columns: ``outcome``, initially ``accepted``, and
``reasons``, which lists the violations. Each check only rejects rows that are still accepted, so
a row keeps the outcome of its first failed check. Rejected rows are flagged, never dropped.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    when,
)

from mortise.functions.clock import utc_date
from mortise.operators import documents
from mortise.operators.constraints import row_rules
from mortise.operators.first_come import losing_claimants
from mortise.operators.joins import flag_matches, lookup, lookup_optional, union_all
from mortise.operators.keys import assign_ids
from mortise.schemas.documents import Field
from mortise.schemas.tables import Attribute, TimeDefault, Table
from mortise.sources.scratch import materialize, materialize_all

ACCEPTED = "accepted"
INVALID = "invalid"
ORPHAN = "orphan"
DUPLICATE = "duplicate"
MISSING = "missing"
ROLLED_BACK = "rolled_back"

UniqueKeys = Sequence[Sequence[str]]


def is_accepted() -> Column:
    """Return a predicate for rows that have passed all checks so far."""
    return expr(f"outcome = '{ACCEPTED}'")


def accepted(judged: DataFrame) -> DataFrame:
    """Return the accepted rows."""
    return judged.filter(is_accepted())


def refused(judged: DataFrame) -> DataFrame:
    """Return the rejected rows."""
    return judged.filter(f"outcome <> '{ACCEPTED}'")


def null_unless_accepted(*columns: str) -> list[Column]:
    """Return the given columns, set to null on rejected rows."""
    return [
        expr(f"IF(outcome = '{ACCEPTED}', `{name}`, NULL) AS `{name}`")
        for name in columns
    ]


def mark_all_accepted(df: DataFrame) -> DataFrame:
    """Add the validation columns to typed rows, marking every row as accepted."""
    return df.selectExpr(
        "*", f"'{ACCEPTED}' AS outcome", "CAST(NULL AS array<string>) AS reasons"
    )


def judge_payloads(
    requests: DataFrame, fields: tuple[Field, ...], malformed: str = INVALID
) -> DataFrame:
    """Parse JSON payloads and add the validation columns, rejecting violations of ``fields``.

    Each field becomes a column, and ``sent`` records which fields were present in each payload. A
    payload that is not a JSON object gets the outcome given by ``malformed``.
    """
    is_valid = documents.is_valid()
    outcome = (
        when(is_valid, ACCEPTED)
        .when(documents.is_malformed(), malformed)
        .otherwise(INVALID)
    )
    return documents.parse_documents(requests, fields).select(
        *requests.columns,
        "doc.*",
        "sent",
        outcome.alias("outcome"),
        when(~is_valid, col("violations")).alias("reasons"),
    )


def refuse(
    judged: DataFrame, outcome: str, violations: Mapping[str, Column]
) -> DataFrame:
    """Set ``outcome`` on the accepted rows that match any condition in ``violations``.

    The names of all matching conditions are recorded in ``reasons``.
    """
    if not violations:
        return judged
    should_reject = is_accepted() & reduce(or_, violations.values())
    reasons = array(*(when(condition, name) for name, condition in violations.items()))
    return judged.withColumns(
        {
            "outcome": when(should_reject, outcome).otherwise(col("outcome")),
            "reasons": coalesce(
                "reasons",
                when(should_reject, array_except(reasons, expr("array(NULL)"))),
            ),
        }
    )


def _default_value(column: Attribute, now: Column) -> Column:
    if column.default is TimeDefault.NOW:
        return now
    if column.default is TimeDefault.TODAY:
        return utc_date(now)
    return lit(column.default).cast(column.type)


def apply_defaults(df: DataFrame, table: Table, now: Column | None = None) -> DataFrame:
    """Fill omitted columns with the table's defaults, preserving explicit nulls.

    A column is omitted if ``df`` lacks it or, per row, if ``sent`` marks it as absent. The primary
    key is not filled. ``now`` is the write timestamp and defaults to the current time.
    """
    now = current_timestamp() if now is None else now
    tracked_fields = df.schema["sent"].dataType.names if "sent" in df.columns else ()
    fill_exprs = {}
    for column in table.columns[1:]:
        name = column.name
        if name not in df.columns:
            fill_exprs[name] = _default_value(column, now)
        elif name in tracked_fields and column.default is not None:
            sent_value = when(col(f"sent.{name}"), col(name))
            fill_exprs[name] = sent_value.otherwise(_default_value(column, now))
    return df.withColumns(fill_exprs)


def reject_invalid(
    judged: DataFrame, table: Table, columns: Collection[str] | None = None
) -> DataFrame:
    """Reject rows that violate a row-level constraint on ``columns`` (all columns by default)."""
    violations = {
        f"{rule.column}: {rule.name}": rule.broken
        for rule in row_rules(table)
        if columns is None or rule.column in columns
    }
    return refuse(judged, INVALID, violations)


def reject_orphans(
    judged: DataFrame, parent_keys: Mapping[str, DataFrame], outcome: str = ORPHAN
) -> DataFrame:
    """Reject rows with a non-null foreign key that is not among its parent's distinct keys."""
    columns, violations = judged.columns, {}
    for column, keys in parent_keys.items():
        judged = flag_matches(judged, column, keys, f"_has_{column}")
        violations[f"{column}: unknown"] = expr(
            f"`{column}` IS NOT NULL AND NOT `_has_{column}`"
        )
    return refuse(judged, outcome, violations).select(*columns)


def reject_missing(judged: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Reject changes whose ``column`` is null or not among the distinct ``keys``."""
    flagged_df = flag_matches(judged, column, keys, "_found")
    return refuse(flagged_df, MISSING, {f"{column}: no such row": ~col("_found")}).drop(
        "_found"
    )


def _unique_violation_message(key: Sequence[str]) -> str:
    return f"{','.join(key)}: not unique"


def _left_join_on_key(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], optional: str | None
) -> DataFrame:
    if list(key) == [optional]:
        return lookup_optional(df, lookup_df, optional)
    return lookup(df, lookup_df, key, "left")


def reject_existing_keys(
    judged: DataFrame, keys: UniqueKeys, stored: DataFrame, optional: str | None = None
) -> DataFrame:
    """Reject rows that share a unique key with a stored row. Nulls never conflict.

    ``optional`` names a single-column key that is often null; it only affects performance.
    """
    columns, violations = judged.columns, {}
    for i, key in enumerate(keys):
        existing_df = _find_existing_keys(stored, judged, key).distinct()
        existing_df = existing_df.withColumn(f"_taken{i}", lit(True))
        judged = _left_join_on_key(judged, existing_df, key, optional)
        violations[_unique_violation_message(key)] = col(f"_taken{i}")
    return refuse(judged, DUPLICATE, violations).select(*columns)


def _find_existing_keys(
    stored: DataFrame, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored keys also present in ``df``; a small batch avoids shuffling the table."""
    return lookup(stored.select(*key), df.select(*key).distinct(), key, "left_semi")


def _find_key_conflicts(
    candidates_df: DataFrame, key: Sequence[str], order: str, stored: DataFrame | None
) -> DataFrame:
    """Return the duplicated values of ``key`` and the candidate to keep for each."""
    keys_df = candidates_df.select(*key, order).dropna()
    if stored is not None:
        keys_df = union_all([keys_df, _find_existing_keys(stored, candidates_df, key)])
    # Stored rows have a null order; if the key is already stored, no candidate is kept.
    winner_sql = f"IF(count(*) = count({order}), min({order}), NULL) AS keeper"
    counts_df = keys_df.groupBy(*key).agg(
        expr(f"struct(count(*) AS n, {winner_sql}) AS _holders")
    )
    return counts_df.filter("_holders.n > 1")


def refuse_duplicates(
    judged: DataFrame,
    keys: UniqueKeys,
    order: str,
    stored: DataFrame | None = None,
    optional: str | None = None,
) -> DataFrame:
    """Reject rows that share a unique key with a stored row or with an earlier candidate.

    Candidates are the rows accepted so far, in ascending ``order``. Nulls never conflict.
    ``judged`` is scanned once per key, so it should be cheap to read. Only conflicting key values
    are joined back to it; there are usually few, in which case full rows are never shuffled.
    See :func:`reject_existing_keys` for ``optional``.
    """
    columns, violations = judged.columns, {}
    conflict_dfs = materialize_all(
        *(_find_key_conflicts(accepted(judged), key, order, stored) for key in keys)
    )
    for i, (key, conflict_df) in enumerate(zip(keys, conflict_dfs)):
        conflict_col = f"_holders{i}"
        judged = _left_join_on_key(
            judged,
            conflict_df.withColumnRenamed("_holders", conflict_col),
            key,
            optional,
        )
        violations[_unique_violation_message(key)] = expr(
            f"{conflict_col} IS NOT NULL AND NOT {conflict_col}.keeper <=> {order}"
        )
    return refuse(judged, DUPLICATE, violations).select(*columns)


def unique_key_tokens(keys: UniqueKeys) -> Column:
    """Serialize each unique key to a string that is equal exactly when rows conflict on that key.

    The token is null if any column of the key is null.
    """
    tokens = (
        f"IF({' AND '.join(f'`{name}` IS NOT NULL' for name in key)}, "
        f"to_json(struct({', '.join(f'`{name}`' for name in key)})), NULL)"
        for key in keys
    )
    return expr(f"CAST(array({', '.join(tokens)}) AS array<string>)")


def refuse_duplicates_in_turn(
    judged: DataFrame,
    keys: UniqueKeys,
    order: str,
    stored: DataFrame | None = None,
    optional: str | None = None,
) -> DataFrame:
    """Reject rows that would violate a unique key if inserted sequentially, in ``order``.

    Unlike in :func:`refuse_duplicates`, a row rejected on one key does not reserve its other keys.
    """
    if stored is not None:
        judged = materialize(reject_existing_keys(judged, keys, stored, optional))
    tokens = explode(unique_key_tokens(keys))
    tokens_df = accepted(judged).select(order, tokens).toDF("claimant", "token")
    flagged_df = flag_matches(
        judged, order, losing_claimants(tokens_df.dropna()), "_lost"
    )
    reason = " or ".join(map(_unique_violation_message, keys))
    return refuse(flagged_df, DUPLICATE, {reason: col("_lost")}).drop("_lost")


def roll_back_statements(judged: DataFrame, statement_column: str) -> DataFrame:
    """Mark accepted rows as rolled back if any row of the same statement was rejected."""
    failed_df = refused(judged).select(statement_column).distinct()
    flagged_df = flag_matches(judged, statement_column, failed_df, "_failed")
    return refuse(flagged_df, ROLLED_BACK, {"statement: failed": col("_failed")}).drop(
        "_failed"
    )


def assign_accepted_ids(
    judged: DataFrame, last_id: int, order: str, id_column: str = "id"
) -> DataFrame:
    """Assign consecutive ids from ``last_id + 1`` to accepted rows; rejected rows get null."""
    return union_all(
        [assign_ids(accepted(judged), last_id, [order], id_column), refused(judged)]
    )
