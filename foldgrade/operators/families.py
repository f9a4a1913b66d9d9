"""Group candidates into fold families by exact single-linkage clustering of their contact sets.

Two models of a target are linked when the Jaccard similarity of their contacts reaches a
threshold. A target with few models is clustered in one task. A heavily skewed target can have millions
of models and quadratically many links, so its full edge list is never materialized:

1. Identical contact sets are deduplicated.
2. Each set is copied to one bucket for each of its rarest contacts; linked sets are guaranteed to share
   such a bucket (prefix filtering; Chaudhuri, Ganti and Kaushik 2006). Singleton buckets are dropped,
   and buckets with the same minimum set id are merged, so each set is replicated only a few times.
3. Buckets are split into blocks. Each block yields a spanning forest, and the forests' connected
   components already recover nearly every large family.
4. In buckets that were split, only sets outside the bucket's largest family can still add a link.
   They are compared with the whole bucket, tile by tile, which makes the result exact.

The first three steps take linear time. The last is quadratic in a bucket with no dominant family,
as any exact method can be, but it is distributed across the cluster and emits only spanning forests.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.functions.arrow import flatten_list_column
from foldgrade.functions.graphs import component_roots, find_similar_sets
from foldgrade.operators.components import (
    connected_components,
    replace_nodes_with_components,
)
from foldgrade.operators.consensus import (
    GROUP_KEYS,
    MAP_SIZE_WEIGHT,
    extract_candidate_contacts,
)
from foldgrade.operators.skew import SaltingPlan, salted_join, cogroup_in_tiles
from foldgrade.session import materialize

SIMILARITY = Fraction(3, 5)
MODELS_PER_BLOCK = 4_000

_CONTACT = [*GROUP_KEYS, "contact"]
_BUCKET = ["leader"]
_EDGES = "a BIGINT, b BIGINT"

# Batch size for set comparisons. When all sets are similar, comparing two batches takes about 60 bytes per pair.
_SETS_AT_ONCE = 768

# The cost of step 3 grows with the block size, and small blocks already connect nearly everything.
_FIRST_PASS_BLOCK = 400

# Exceeds the number of positions in any map, so a (model, contact) pair can be packed into one integer.
_POSITIONS = 1 << 31


def cluster_fold_families(
    candidates: DataFrame,
    min_similarity: Fraction = SIMILARITY,
    block: int = MODELS_PER_BLOCK,
) -> DataFrame:
    """Return one row per model with its family's minimum candidate id and number of models.

    A model is identified by candidate id, target and side length; its contacts are the union over its rows.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, got {min_similarity}"
        )

    def cluster_group(group: pa.Table) -> pa.Table:
        ids = group["candidate_id"].to_numpy()
        ids, first_row_idx, row_to_model = np.unique(
            ids, return_index=True, return_inverse=True
        )
        parent_idx, flat_contacts = flatten_list_column(group["contacts"])
        parent_idx, flat_contacts = np.divmod(
            np.unique(row_to_model[parent_idx] * _POSITIONS + flat_contacts), _POSITIONS
        )
        contacts = pa.ListArray.from_arrays(
            parent_idx.searchsorted(np.arange(len(ids) + 1)), flat_contacts
        )
        models = pa.table({"node": np.arange(len(ids)), "contacts": contacts})
        roots = _find_component_roots(len(ids), models, models, min_similarity)
        return (
            group.select([*GROUP_KEYS, "candidate_id"])
            .take(first_row_idx)
            .append_column("cluster_id", pa.array(ids[roots], pa.string()))
            .append_column("cluster_size", pa.array(np.bincount(roots)[roots]))
        )

    contact_lists = extract_candidate_contacts(candidates)
    skew_plan = SaltingPlan.measure(
        contact_lists, GROUP_KEYS, block, weight=MAP_SIZE_WEIGHT
    )
    schema = "protein_id STRING, side INT, candidate_id STRING, cluster_id STRING, cluster_size BIGINT"
    families = (
        skew_plan.cold_rows(contact_lists)
        .groupBy(*GROUP_KEYS)
        .applyInArrow(cluster_group, schema)
    )
    if skew_plan:
        return families.unionByName(
            _cluster_large_groups(
                skew_plan.hot_rows(contact_lists), min_similarity, block
            )
        )
    return families


def _cluster_large_groups(
    contact_lists: DataFrame, min_similarity: Fraction, block: int
) -> DataFrame:
    models = materialize(
        contact_lists.selectExpr(
            *GROUP_KEYS, "candidate_id", "explode_outer(contacts) AS contact"
        )
        .groupBy(*GROUP_KEYS, "candidate_id")
        .agg(F.expr("sort_array(collect_set(contact)) AS contacts"))
        .selectExpr(
            "*", "sha2(to_json(struct(protein_id, side, contacts)), 256) AS digest"
        )
    )
    nonempty_models = models.filter("size(contacts) > 0")
    families = _cluster_contact_sets(
        nonempty_models.drop("candidate_id").distinct(), min_similarity, block
    )
    assignments = materialize(
        salted_join(nonempty_models.drop("contacts"), families, ["digest"])
    )
    family_stats = assignments.groupBy("family").agg(
        F.expr("min(candidate_id) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    singletons = models.filter("size(contacts) = 0").selectExpr(
        *GROUP_KEYS, "candidate_id", "candidate_id AS cluster_id", "1L AS cluster_size"
    )
    return (
        salted_join(assignments, family_stats, ["family"])
        .drop("family", "digest")
        .unionByName(singletons)
    )


def _cluster_contact_sets(
    contact_sets: DataFrame, min_similarity: Fraction, block: int
) -> DataFrame:
    """Cluster distinct contact sets and return each set's ``digest`` and ``family`` id."""

    def link_within_block(members: pa.Table) -> pa.Table:
        return _spanning_forest(members, members, min_similarity)

    def link_across_blocks(minority_members: pa.Table, members: pa.Table) -> pa.Table:
        return _spanning_forest(minority_members, members, min_similarity)

    contact_sets = materialize(
        contact_sets.selectExpr("*", "monotonically_increasing_id() AS family")
    )
    bucket_entries = _explode_prefix_buckets(
        contact_sets.drop("digest"), min_similarity
    )
    skew_plan = SaltingPlan.measure(
        bucket_entries, _BUCKET, min(block, _FIRST_PASS_BLOCK), weight=MAP_SIZE_WEIGHT
    )
    blocks = skew_plan.deal(bucket_entries).groupBy(*_BUCKET, "slice")
    initial_components = connected_components(
        blocks.applyInArrow(link_within_block, _EDGES)
    )
    families = replace_nodes_with_components(
        contact_sets.select("digest", "family"), "family", initial_components
    )
    if not skew_plan:
        return families

    members = materialize(
        replace_nodes_with_components(
            skew_plan.hot_rows(bucket_entries), "family", initial_components
        )
    )
    multi_family_buckets = (
        members.groupBy(*_BUCKET, "family")
        .count()
        .groupBy(*_BUCKET)
        .agg(
            F.expr("max_by(family, count) AS largest"), F.expr("count(*) AS n_families")
        )
        .filter("n_families > 1")
    )
    members = salted_join(members, materialize(multi_family_buckets), _BUCKET)
    minority_members = members.filter("family != largest")
    remaining_edges = cogroup_in_tiles(
        minority_members, members, _BUCKET, block, MAP_SIZE_WEIGHT
    ).applyInArrow(link_across_blocks, _EDGES)
    return replace_nodes_with_components(
        families, "family", connected_components(remaining_edges)
    )


def _explode_prefix_buckets(
    contact_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Copy each set to the buckets of its prefix: its rarest contacts, one more than a linked set can be missing.

    Two sets only need to be compared in the bucket of their rarest common contact, and their overlap is bounded by
    the contacts from that position on. A set is therefore pruned from a bucket if that bound rules out a link with
    even the bucket's smallest set (positional filtering; Xiao et al. 2008). This excludes models that share only a
    common core.
    """
    contacts_by_frequency = (
        contact_sets.selectExpr(*GROUP_KEYS, "explode(contacts) AS contact")
        .groupBy(*_CONTACT)
        .count()
        .groupBy(*GROUP_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(count, contact))).contact AS by_rarity"
            )
        )
    )
    max_distance = 1 - min_similarity
    prefix_length_expr = f"int(bigint(size(contacts)) * {max_distance.numerator} DIV {max_distance.denominator}) + 1"
    prefixes = salted_join(contact_sets, contacts_by_frequency, GROUP_KEYS).selectExpr(
        *GROUP_KEYS,
        "family",
        "bigint(size(contacts)) AS size",
        f"slice(array_intersect(by_rarity, contacts), 1, {prefix_length_expr}) AS rarest",
    )
    prefix_contacts = materialize(prefixes).selectExpr(
        "* EXCEPT (rarest)", "posexplode(rarest) AS (place, contact)"
    )
    bucket_stats = prefix_contacts.groupBy(*_CONTACT).agg(
        F.expr("min(family) AS leader"),
        F.expr("min(size) AS smallest"),
        F.expr("count(*) AS n"),
    )
    numerator, denominator = min_similarity.as_integer_ratio()
    bucket_assignments = (
        salted_join(prefix_contacts, bucket_stats.filter("n > 1"), _CONTACT)
        .filter(
            f"(size - place) * {numerator + denominator} >= {numerator} * (size + smallest)"
        )
        .select("leader", "family")
        .distinct()
    )
    return materialize(
        bucket_assignments.join(
            contact_sets.select("family", "contacts").hint("merge"), "family"
        )
    )


def _spanning_forest(
    left: pa.Table, right: pa.Table, min_similarity: Fraction
) -> pa.Table:
    """Return at most one edge per family, with the same connectivity as all links between ``left`` and ``right``."""
    families = np.union1d(left["family"], right["family"])
    tables = [left] if left is right else [left, right]
    tables = [
        table.append_column("node", [families.searchsorted(table["family"])])
        for table in tables
    ]
    roots = families[
        _find_component_roots(len(families), tables[0], tables[-1], min_similarity)
    ]
    return pa.table({"a": families[roots != families], "b": roots[roots != families]})


def _find_component_roots(
    n_nodes: int, left: pa.Table, right: pa.Table, min_similarity: Fraction
) -> np.ndarray:
    """Return the minimum node in each ``node``'s component, linking similar ``contacts`` across the two tables.

    Sets are compared in small tiles, and only the roots are kept between tiles, so memory scales with the
    number of sets rather than links. A tile whose sets are all connected already is skipped.
    """
    roots, left_batches = np.arange(n_nodes), left.to_batches(_SETS_AT_ONCE)
    if left is right:
        batch_pairs = combinations_with_replacement(left_batches, 2)
    else:
        batch_pairs = product(left_batches, right.to_batches(_SETS_AT_ONCE))
    for left_batch, right_batch in batch_pairs:
        left_roots, right_roots = (
            roots[batch["node"].to_numpy()] for batch in (left_batch, right_batch)
        )
        if len(np.union1d(left_roots, right_roots)) > 1:
            left_idx, right_idx = find_similar_sets(
                flatten_list_column(left_batch["contacts"]),
                flatten_list_column(right_batch["contacts"]),
                min_similarity,
            )
            roots = component_roots(
                n_nodes, left_roots[left_idx], right_roots[right_idx]
            )[roots]
    return roots
