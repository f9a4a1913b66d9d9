"""Contact map agreement among a target's candidates, and between each candidate and the native.

Only maps with the same target and side length are comparable; they form a *group*. No step compares maps
pairwise. Votes per contact are summed with a regular aggregation, and every map is compared with its
group's totals, whose size depends on the side length but not on the number of candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions import matrices
from foldgrade.functions.arrow import flatten_list_column
from foldgrade.operators.maps import extract_contact_lists, measure_valid_maps
from foldgrade.operators.skew import ROWS_PER_SLICE, SaltingPlan, salted_join
from foldgrade.session import materialize, materialize_table

GROUP_KEYS = ["protein_id", "side"]

# Maximum number of maps whose contacts are reweighted in a single task.
MAPS_PER_TASK = 20_000

# Row weight for sizing tasks that hold whole groups: a map with many contacts counts as several maps.
MAP_SIZE_WEIGHT = "greatest(size(contacts) / 500, 1)"

# Position 0 is on the diagonal and so is never a contact. Prepending it to every map as a sentinel
# lets one aggregation count both the maps and their contacts.
_CONTACTS_WITH_SENTINEL = "array_prepend(contacts, 0)"


def extract_candidate_contacts(candidates: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract and checkpoint the contacts of every candidate with a valid map, excluding natives."""
    non_natives = candidates.filter("protein_id IS NOT NULL")
    return materialize(
        extract_contact_lists(
            non_natives.select(
                "candidate_id", "protein_id", *extra_columns, "contact_map"
            )
        )
    )


def build_consensus_map(candidates: DataFrame, min_frequency: float = 0.5) -> DataFrame:
    """Return the contacts found in at least ``min_frequency`` of a group's maps, skipping single-map groups."""

    def extract_weighted_contacts(matrix: np.ndarray) -> tuple:
        contacts = matrices.contacts(matrix)
        return contacts, matrix.take(contacts)

    contact_maps = candidates.filter("protein_id IS NOT NULL").select(
        "protein_id", "contact_map"
    )
    votes_expr = f"inline(arrays_zip({_CONTACTS_WITH_SENTINEL}, array_prepend(weights, 0D))) AS (contact, weight)"
    return (
        measure_valid_maps(
            contact_maps,
            extract_weighted_contacts,
            "contacts ARRAY<INT>, weights ARRAY<DOUBLE>",
        )
        .selectExpr(*GROUP_KEYS, votes_expr)
        .groupBy(*GROUP_KEYS, "contact")
        .agg(F.expr("count(*) AS n_maps"), F.expr("avg(weight) AS mean_weight"))
        .selectExpr(
            "*", "max(n_maps) OVER (PARTITION BY protein_id, side) AS group_size"
        )
        .filter(
            f"contact > 0 AND group_size > 1 AND n_maps >= {min_frequency} * group_size"
        )
        .selectExpr(
            *GROUP_KEYS,
            "int(contact DIV side) AS i",
            "contact % side AS j",
            "n_maps",
            "n_maps / group_size AS frequency",
            "mean_weight",
        )
    )


def with_peer_consensus(
    contacts: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Replace the ``contacts`` column of a checkpointed DataFrame with ``n_peers`` and ``consensus``.

    A map's peers are the other maps in its group, and ``consensus`` is the Dice coefficient pooled over them:
    a quality estimate from 0 to 1 that does not require a native.
    """
    with_totals = _with_vote_totals(
        contacts, SaltingPlan.for_join(contacts, GROUP_KEYS, rows_per_slice), "1D"
    )
    return with_totals.selectExpr(
        *[name for name in contacts.columns if name != "contacts"],
        "bigint(group_say) - 1 AS n_peers",
        """try_divide(
            2 * (own_votes - size(contacts)),
            (group_say - 2) * size(contacts) + all_votes) AS consensus""",
    )


def compute_reweighted_agreement(
    candidates: DataFrame, iterations: int = 10, maps_per_task: int = MAPS_PER_TASK
) -> DataFrame:
    """Compute each map's Dice ``agreement`` with a consensus that weights maps by their agreement.

    Agreement and consensus are updated alternately. A group that fits in one task runs all iterations
    locally after a single shuffle; larger groups iterate across the cluster.
    """
    contact_lists = extract_candidate_contacts(candidates).filter("size(contacts) > 0")
    key_columns = ["candidate_id", *GROUP_KEYS]

    def reweight_group(group: pa.Table) -> pa.Table:
        row_idx, contacts = flatten_list_column(group["contacts"])
        contact_counts = np.bincount(row_idx)
        agreement = np.ones(len(group))
        for _ in range(iterations):
            support = np.bincount(contacts, agreement[row_idx]) / agreement.sum()
            agreement = (
                2
                * np.bincount(row_idx, support[contacts])
                / (contact_counts + support.sum())
            )
        return group.select(key_columns).append_column("agreement", pa.array(agreement))

    skew_plan = SaltingPlan.measure(
        contact_lists, GROUP_KEYS, maps_per_task, weight=MAP_SIZE_WEIGHT
    )
    schema = "candidate_id STRING, protein_id STRING, side INT, agreement DOUBLE"
    result = (
        skew_plan.cold_rows(contact_lists)
        .groupBy(*GROUP_KEYS)
        .applyInArrow(reweight_group, schema)
    )
    if skew_plan:
        join_plan = SaltingPlan.for_join(
            skew_plan.hot_rows(contact_lists),
            GROUP_KEYS,
            min(maps_per_task, ROWS_PER_SLICE),
        )
        state = join_plan.deal(
            skew_plan.hot_rows(contact_lists).selectExpr("*", "1D AS agreement")
        )
        agreement_expr = (
            "2 * own_votes / (group_say * size(contacts) + all_votes) AS agreement"
        )
        for _ in range(iterations):
            with_totals = _with_vote_totals(state, join_plan, "agreement")
            state = materialize_table(
                with_totals.selectExpr(
                    *key_columns, "contacts", "slice", agreement_expr
                )
            )
        result = result.unionByName(state.select(*result.columns))
    return result.selectExpr(*key_columns, "least(agreement, 1) AS agreement")


def _with_vote_totals(
    df: DataFrame, join_plan: SaltingPlan, weight_expr: str
) -> DataFrame:
    """Add three vote totals to each row, where every map votes for its contacts with weight ``weight_expr``.

    ``group_say`` is the total weight of the group's maps, ``all_votes`` sums the votes for all of the
    group's contacts, and ``own_votes`` sums the votes for this row's contacts.
    """
    dense_votes_expr = """flatten(transform(tally, (entry, i) -> array_append(
        array_repeat(0D, IF(i = 0, 0, entry.contact - tally[i - 1].contact - 1)), entry.votes)))"""
    vote_totals = (
        df.selectExpr(
            *GROUP_KEYS,
            f"{weight_expr} AS say",
            f"explode({_CONTACTS_WITH_SENTINEL}) AS contact",
        )
        .groupBy(*GROUP_KEYS, "contact")
        .agg(F.expr("sum(say) AS votes"))
        .groupBy(*GROUP_KEYS)
        .agg(
            F.expr("sort_array(collect_list(struct(contact, votes))) AS tally"),
            F.expr("sum(IF(contact > 0, votes, 0)) AS all_votes"),
        )
        .selectExpr(*GROUP_KEYS, "all_votes", f"{dense_votes_expr} AS votes")
    )
    return join_plan.join(df, vote_totals).selectExpr(
        "* EXCEPT (votes)",
        "votes[0] AS group_say",
        "aggregate(contacts, 0D, (total, contact) -> total + votes[contact]) AS own_votes",
    )


def compute_native_recovery(candidates: DataFrame) -> DataFrame:
    """Compute the precision and recall of each candidate's contacts against its target's native contacts.

    Multiple native rows with the same target and side length are merged by taking the union of their contacts.
    """
    contact_lists = materialize(
        extract_contact_lists(
            candidates.select("candidate_id", "protein_id", "contact_map")
        )
    )
    natives = (
        contact_lists.filter("protein_id IS NULL")
        .selectExpr(
            "candidate_id AS protein_id", "side", "explode_outer(contacts) AS contact"
        )
        .groupBy(*GROUP_KEYS)
        .agg(F.expr("collect_set(contact) AS native"))
    )
    return (
        salted_join(contact_lists.filter("protein_id IS NOT NULL"), natives, GROUP_KEYS)
        .selectExpr(
            "candidate_id",
            "protein_id",
            "bigint(size(contacts)) AS n_contacts",
            "bigint(size(native)) AS n_native",
            "bigint(size(array_intersect(contacts, native))) AS n_shared",
        )
        .selectExpr(
            "*",
            "try_divide(n_shared, n_contacts) AS precision",
            "try_divide(n_shared, n_native) AS recall",
        )
    )
