"""Group near-duplicate documents using an exact prefix-tree similarity join on their shingle sets.

Each set's elements are sorted by ascending frequency. Two similar sets must share an element in their
short prefixes (prefix filtering; Chaudhuri, Ganti and Kaushik 2006), so only sets with a common prefix
element need to be compared. Each element is assigned to the set with the lowest node id that contains it,
its *leader*, so a set is shuffled to a few leaders rather than once per element. Each leader's sets are
joined in a :class:`SetTrie`.

To handle skew, a leader with many sets is split into slices. Each slice is joined with itself and the
leader, which connects almost all of a large group of near-duplicates in linear time. Only the sets still
outside the leader's largest group are then joined with the other slices.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.llm import shingles
from foldgrade.llm.arrays import lengths_to_offsets
from foldgrade.llm.frames import (
    join_document_results,
    document_key,
    materialize_keys,
    unused_column_name,
)
from foldgrade.llm.set_trie import SetTrie
from foldgrade.operators.components import (
    connected_components,
    replace_nodes_with_components,
)
from foldgrade.session import materialize_table

SHINGLE_WIDTH = 5
SIMILARITY_THRESHOLD = Fraction(4, 5)

SETS_PER_SLICE = 500

# A set with more elements than this counts as multiple sets towards a slice's capacity.
_ELEMENTS_PER_SET = 500


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_width: int = SHINGLE_WIDTH,
    threshold: Fraction = SIMILARITY_THRESHOLD,
    sets_per_slice: int = SETS_PER_SLICE,
    postings_per_bucket: int = shingles.POSTINGS_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    A document's shingles are its distinct n-grams of ``shingle_width`` words, with ASCII letters
    lowercased; a shorter document forms a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``, and ``component_id`` is the minimum id in the connected component.
    Texts that are null or have no words have empty sets and match nothing. Rows that share an id are each
    compared by their own text; other columns are ignored.
    Empty input yields no rows. A very long text needs tens of times its size in worker memory.
    ``sets_per_slice`` and ``postings_per_bucket`` limit task memory and do not affect the result.
    """
    grouped = _assign_groups(
        docs, shingle_width, threshold, sets_per_slice, postings_per_bucket
    )
    component_id = F.coalesce("head.doc_id", "doc_id").alias("component_id")
    return grouped.select(
        "doc_id", "version", F.col("size").alias("n_shingles"), component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_width: int = SHINGLE_WIDTH,
    threshold: Fraction = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the minimum id, with all its columns, per :func:`find_near_duplicate_groups` group.

    Null ids sort last, and ties are broken by a hash of the text. Rows without words are always kept.
    """
    grouped = _assign_groups(docs, shingle_width, threshold).filter("size > 0")
    is_head = F.expr("head.doc_id <=> doc_id AND head.version = version").alias(
        "is_head"
    )
    duplicate_keys = (
        grouped.groupBy("doc_id", "version", is_head)
        .count()
        .filter("NOT is_head OR count > 1")
    )
    flag_col = unused_column_name(docs)
    flagged_df = join_document_results(
        docs,
        materialize_keys(duplicate_keys.drop("count")),
        F.struct(F.col("is_head").alias(flag_col)),
    )
    deduped_heads = flagged_df.filter(F.col(flag_col)).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        flagged_df.filter(F.col(flag_col).isNull())
        .unionByName(deduped_heads)
        .drop(flag_col)
    )


def _assign_groups(
    docs: DataFrame,
    shingle_width: int,
    threshold: Fraction,
    sets_per_slice: int = SETS_PER_SLICE,
    postings_per_bucket: int = shingles.POSTINGS_PER_BUCKET,
) -> DataFrame:
    """Return each row's key, set ``size`` and ``head``: its group representative's key, or null for an empty set."""
    if not 0 < threshold <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = Fraction(threshold).limit_denominator(1_000_000)
    summary = materialize_table(
        shingles.summarise_shingle_sets(
            docs.select(*document_key(), "text"), shingle_width
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "version")
    nodes = materialize_keys(
        summary.filter("size > 0")
        .groupBy("node", "size")
        .agg(F.min(sort_key).alias("key"))
    )
    elements = shingles.find_shared_elements(
        docs, summary, shingle_width, postings_per_bucket
    )
    sets = materialize_table(_build_ordered_sets(elements, nodes, threshold))
    components = _find_components(sets, threshold, sets_per_slice)

    node_groups = materialize_keys(
        replace_nodes_with_components(
            nodes.withColumn("group", F.col("node")), "group", components
        )
    )
    heads = materialize_keys(
        node_groups.groupBy("group").agg(F.min("key").alias("head"))
    )
    joined = summary.join(node_groups.join(heads, "group"), ["node", "size"], "left")
    return joined.select("doc_id", "version", "size", "head")


def _build_ordered_sets(
    elements: DataFrame, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``node``, ``size``, sorted ``elements`` and ``prefix`` for the sets that could have a match.

    An element is in the prefix if its weight plus that of all later elements reaches the minimum overlap
    required for a match.
    """
    numerator, denominator = threshold.as_integer_ratio()
    suffix_weight = (
        "sum(weight) OVER (PARTITION BY node ORDER BY frequency DESC, element DESC)"
    )
    return (
        elements.repartition("node")
        .groupBy("node", "frequency", "element")
        .agg(F.sum("weight").alias("weight"))
        .selectExpr("*", f"{suffix_weight} AS from_here")
        .join(nodes.select("node", "size"), "node")
        .groupBy("node", "size")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(frequency, element, weight))) AS elements"
            ),
            F.expr(
                f"collect_list(element) FILTER (WHERE from_here * {denominator} >= size * {numerator}) AS prefix"
            ),
        )
        .filter("size(prefix) > 0")
    )


def _find_components(
    sets: DataFrame, threshold: Fraction, sets_per_slice: int
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has at least one edge."""
    members = materialize_keys(_assign_slices(sets, threshold, sets_per_slice))
    slice_ids_expr = "IF(node = leader, sequence(0, slices - 1), array(slice))"
    within_slice_tiles = members.selectExpr(
        "node",
        "leader",
        f"explode({slice_ids_expr}) AS slice",
        "0 AS round",
        "true AS stored",
        "true AS probe",
        "node AS group",
    )
    edges = materialize_table(_join_tiles(within_slice_tiles, sets, threshold))
    components = connected_components(edges)
    sliced_members = members.filter("slices > 1")
    if sliced_members.isEmpty():
        return components
    member_groups = materialize_keys(
        replace_nodes_with_components(
            sliced_members.withColumn("group", F.col("node")), "group", components
        )
    )
    cross_slice_edges = materialize_table(
        _join_tiles(
            _build_cross_slice_tiles(member_groups, sets_per_slice), sets, threshold
        )
    )
    return (
        components
        if cross_slice_edges.isEmpty()
        else connected_components(edges.unionByName(cross_slice_edges))
    )


def _assign_slices(
    sets: DataFrame, threshold: Fraction, sets_per_slice: int
) -> DataFrame:
    """Return one row per ``node`` and leader, with its capacity cost (``room``), ``slice`` and total ``slices``.

    Similar sets are at most one size class apart. Each element is keyed by both the set's size class and
    the next, so a long text isn't shuffled to all the short texts it quotes. A set is also pruned if its
    total shared weight is too low to match even the smallest set containing the element. This filters out
    pages that are mostly one template but match nothing.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefixes = (
        sets.selectExpr(
            "* EXCEPT (elements)",
            f"greatest(size(elements) / {_ELEMENTS_PER_SET}, 1) AS room",
            "aggregate(elements.weight, 0L, (total, weight) -> total + weight) AS shared",
            f"floor(log({1.01 / threshold}D, size)) AS class",
        )
        .selectExpr("*", "explode(array(class, class + 1)) AS near")
        .selectExpr("*", "explode(prefix) AS own")
        .selectExpr("node", "size", "shared", "room", "xxhash64(own, near) AS element")
    )
    leaders = prefixes.groupBy("element").agg(
        F.min("node").alias("leader"),
        F.min("size").alias("smallest"),
        F.count("*").alias("n"),
    )
    with_leaders = prefixes.join(materialize_keys(leaders.filter("n > 1")), "element")
    candidates = with_leaders.filter(
        f"shared * {numerator + denominator} >= {numerator} * (size + smallest)"
    )
    members = materialize_keys(candidates.select("leader", "node", "room").distinct())
    slice_counts = members.groupBy("leader").agg(
        F.expr(f"int(ceil(sum(room) / {sets_per_slice:d})) AS slices")
    )
    with_slice_counts = members.join(materialize_keys(slice_counts), "leader")
    return with_slice_counts.selectExpr(
        "*", "int(pmod(xxhash64(node), slices)) AS slice"
    )


def _build_cross_slice_tiles(
    member_groups: DataFrame, sets_per_slice: int
) -> DataFrame:
    """Build tiles in which the sets outside a leader's largest group probe each slice, in rounds of bounded size."""
    probe_plans = materialize_keys(
        member_groups.groupBy("leader", "group")
        .agg(F.sum("room").alias("room"))
        .groupBy("leader")
        .agg(
            F.expr("max_by(group, room) AS largest"),
            F.expr(
                f"int(ceil((sum(room) - max(room)) / {sets_per_slice:d})) AS rounds"
            ),
        )
        .filter("rounds > 0")
    )
    joined = member_groups.join(probe_plans, "leader")
    key_cols = ["node", "leader", "group"]
    build_side = joined.selectExpr(
        *key_cols,
        "slice",
        "explode(sequence(0, rounds - 1)) AS round",
        "true AS stored",
    )
    probe_side = joined.filter("group != largest").selectExpr(
        *key_cols,
        "explode(sequence(0, slices - 1)) AS slice",
        "int(pmod(xxhash64(node, leader), rounds)) AS round",
        "false AS stored",
    )
    return build_side.unionByName(probe_side).withColumn("probe", ~F.col("stored"))


def _join_tiles(
    tile_assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Run the trie join within each tile and return the resulting edges (``a``, ``b``)."""

    def join_tile(tile: pa.Table) -> pa.Table:
        nodes, sizes, groups, is_stored, is_probe = (
            tile[name].to_numpy()
            for name in ("node", "size", "group", "stored", "probe")
        )
        frequency, element, weight = (
            field.to_numpy() for field in pc.list_flatten(tile["elements"]).flatten()
        )
        _, first_index, inverse = np.unique(
            element, return_index=True, return_inverse=True
        )
        rank = np.argsort(np.argsort(frequency[first_index], kind="stable"))[inverse]
        trie = SetTrie(
            rank,
            weight,
            lengths_to_offsets(pc.list_value_length(tile["elements"]).to_numpy()),
            sizes,
        )
        edges = trie.join(
            np.flatnonzero(is_stored), np.flatnonzero(is_probe), groups, threshold
        )
        return pa.table(
            list(nodes[np.array(edges, int).reshape(-1, 2).T]), names=["a", "b"]
        )

    tiles = tile_assignments.join(sets.drop("prefix"), "node").groupBy(
        "leader", "slice", "round"
    )
    return tiles.applyInArrow(join_tile, "a BIGINT, b BIGINT")
