"""Distributed first-come, first-served conflict resolution across multiple unique keys.

Each claimant requests a few tokens (such as a registry number and an email) and acquires all of
them unless an earlier winner holds one. Losers hold no tokens, so an outcome can depend on an
arbitrarily long chain of earlier outcomes. A claimant that is first on all its tokens wins, which
resolves ordinary conflicts. For the rest, two strategies alternate to find guaranteed winners:

- a sequential scan of each range partition, which resolves conflicts local to that partition;
- a parity test, which resolves a simple chain in logarithmic time across any number of partitions.

Any claimant that shares a token with a winner loses. Winners and losers are removed, and the
process repeats on the remaining claims.
"""

from collections.abc import Iterator
from itertools import chain, cycle, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mortise.operators.components import connected_components
from mortise.operators.joins import lookup, union_all
from mortise.sources.scratch import keeping_only_its_result, materialize


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return claims on tokens with multiple claimants, adding each token's ``first`` claimant."""
    contested_tokens = (
        claims.groupBy("token")
        .agg(F.min("claimant").alias("first"), F.max("claimant").alias("last"))
        .where("first < last")
        .drop("last")
    )
    return materialize(
        lookup(claims.select("claimant", "token"), contested_tokens, "token")
    )


def _find_uncontested_winners(claims: DataFrame) -> DataFrame:
    claimants = claims.groupBy("claimant").agg(
        expr("every(claimant = first) AS unopposed")
    )
    return claimants.where("unopposed").select("claimant")


def _winners_by_scan(claims: DataFrame) -> DataFrame:
    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A token in neither set is undetermined: it may be taken in this or an earlier partition.
        free_tokens = set()
        taken_tokens = set()
        winners = []
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for claimant, claimant_rows in groupby(rows, key=lambda row: row.claimant):
            first_by_token = {row.token: row.first for row in claimant_rows}
            free_tokens.update(
                token for token, first in first_by_token.items() if first == claimant
            )
            if taken_tokens.isdisjoint(first_by_token):
                if free_tokens.issuperset(first_by_token):
                    winners.append(claimant)
                    taken_tokens.update(first_by_token)
                free_tokens.difference_update(first_by_token)
        yield pd.DataFrame({"claimant": pd.Series(winners, dtype="int64")})

    partitioned = claims.repartitionByRange("claimant").sortWithinPartitions("claimant")
    return partitioned.mapInPandas(scan_partition, "claimant bigint")


def _find_winners_by_parity(claims: DataFrame) -> DataFrame:
    later_claims = claims.where("claimant > first")
    second_claimants = later_claims.groupBy("token").agg(
        F.min("claimant").alias("second")
    )
    claimants = materialize(
        lookup(claims, second_claimants, "token")
        .groupBy("claimant")
        .agg(
            expr("count_if(claimant > first) + count_if(claimant > second) AS rivals"),
            F.min("first").alias("rival"),
        )
    )
    # A claimant with one earlier rival wins if and only if that rival loses. Statements in a
    # connected component share a truth value, and a claimant with no earlier rival always wins.
    equivalences = claimants.where("rivals = 1").selectExpr(
        "stack(2, claimant || ' wins', rival || ' loses', claimant || ' loses', rival || ' wins')"
    )
    statements = claimants.selectExpr(
        "claimant", "rivals", "claimant || ' wins' AS node"
    )
    statements = lookup(
        statements, connected_components(equivalences), "node", "left"
    ).selectExpr("claimant", "rivals", "coalesce(component, node) AS meaning")
    true_components = statements.where("rivals = 0").select("meaning")
    return statements.join(true_components, "meaning", "left_semi").select("claimant")


@keeping_only_its_result
def losing_claimants(claims: DataFrame) -> DataFrame:
    """Return each losing ``claimant``, given distinct ``(claimant, token)`` claims.

    Claimants are integers, and lower values take priority.
    """
    unresolved = _find_conflicting_claims(claims)
    loser_dfs = [unresolved.select("claimant").limit(0)]
    for find_winners in chain(
        [_find_uncontested_winners], cycle((_winners_by_scan, _find_winners_by_parity))
    ):
        if unresolved.isEmpty():
            break
        winning_claims = unresolved.join(
            find_winners(unresolved), "claimant", "left_semi"
        )
        resolved = materialize(
            lookup(
                unresolved,
                winning_claims.selectExpr("token", "claimant AS winner"),
                "token",
            )
            .groupBy("claimant")
            .agg(expr("bool_or(winner <> claimant) AS lost"))
        )
        loser_dfs.append(resolved.where("lost").select("claimant"))
        unresolved = _find_conflicting_claims(
            unresolved.join(resolved, "claimant", "left_anti")
        )
    return union_all(loser_dfs)
