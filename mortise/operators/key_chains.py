"""Predict the outcomes of chained key changes using pointer doubling.

A key change *follows* the previous change on its old key if that change moved a row there, and
*awaits* the previous change on its new key if that change vacated it. Fixed-point iteration
propagates an outcome across only one such dependency per pass. This module propagates it to the
end of every chain in a logarithmic number of steps, producing the next estimate for a
:class:`~.key_log.KeyLog`.

A dependency is used only if it is consistent with the previous estimate. Any correct prefix of
outcomes therefore stays correct, and iteration still converges to the result of applying the log
sequentially.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, struct, when

from mortise.operators.joins import lookup
from mortise.operators.ordering import running_max
from mortise.sources.scratch import materialize


def build_dependency_links(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, role, earlier)``: the change each follows (own) or awaits (new)."""
    endpoints = requests.filter("op = 'REKEY' AND id <> new_id").selectExpr(
        "request_id", "at", "target", "stack(2, 'own', id, 'new', new_id) AS (role, id)"
    )
    # Emit two rows per endpoint: one reads the previous change on its key, the next records its own.
    timeline = endpoints.withColumn("marks", explode(lit([False, True])))
    change_marker = when(col("marks"), struct("at", "request_id", "role"))
    with_previous = running_max(
        timeline, "earlier", change_marker, ["target", "id"], ["at", "marks"]
    )
    links = with_previous.filter("NOT marks AND earlier.role <> role")
    return materialize(links.select("request_id", "role", "earlier"))


def _init_chain_state(links: DataFrame, probe_results: DataFrame) -> DataFrame:
    """Return each linked change's local state and pointers to the changes it depends on."""
    linked_ids = links.select("request_id").union(links.select("earlier.request_id"))
    # A link holds if the key's observed state was caused by the earlier change or by its failure.
    is_consistent = (
        "written_at = earlier.at OR "
        "(coalesce(written_at < earlier.at, true) AND (row IS NULL) = (role = 'own'))"
    )
    predecessor_id = f"IF({is_consistent}, earlier.request_id, NULL)"
    return (
        probe_results.filter("op = 'REKEY'")
        .join(linked_ids, "request_id", "left_semi")
        .join(links, ["request_id", "role"], "left")
        .groupBy("request_id")
        .agg(
            expr("max(IF(role = 'own', row, NULL)) AS row"),
            expr("every(role = 'own' OR row IS NULL) AS free"),
            expr(f"max(IF(role = 'own', {predecessor_id}, NULL)) AS follows"),
            expr(f"max(IF(role = 'new', {predecessor_id}, NULL)) AS awaits"),
        )
        .selectExpr(
            "request_id",
            "IF(follows IS NULL, row IS NOT NULL AND (free OR awaits IS NOT NULL), free) AS ok",
            "coalesce(follows, awaits) AS ok_from",
            "row",
            "follows AS row_from",
        )
    )


def predict_moved_rows(links: DataFrame, probe_results: DataFrame) -> DataFrame:
    """Return ``(request_id, row)`` for each linked change: the row it should move, or null.

    ``probe_results`` holds the ``row`` found by each request's probes and its ``written_at`` time.
    """
    state = materialize(_init_chain_state(links, probe_results))
    while not state.filter("ok_from IS NOT NULL OR row_from IS NOT NULL").isEmpty():
        ok_df = state.selectExpr(
            "request_id AS ok_from", "struct(ok, ok_from) AS by_ok"
        )
        row_df = state.selectExpr(
            "request_id AS row_from", "struct(row, row_from) AS by_row"
        )
        state = materialize(
            lookup(
                lookup(state, ok_df, "ok_from", "left"), row_df, "row_from", "left"
            ).selectExpr(
                "request_id",
                "ok AND coalesce(by_ok.ok, true) AS ok",
                "by_ok.ok_from",
                "IF(row_from IS NULL, row, by_row.row) AS row",
                "by_row.row_from",
            )
        )
    return state.selectExpr("request_id", "IF(ok, row, NULL) AS row")
