"""Connected components of pairwise matches within groups, computed without enumerating all pairs.

Each group is split into blocks of bounded size, and tasks emit only a spanning forest per block. If
a large group is still disconnected, members outside its largest component are compared with all
others in tiles (pairs of blocks). The cost for a well-connected group is therefore linear in its
size, and no link is missed.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.tasks import iter_sorted_groups
from rosterlake.operators.components import connected_components
from rosterlake.operators.skew import Lookup, shuffle_partitions
from rosterlake.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000
_EDGE_SCHEMA = "node bigint, root bigint"

# Takes the rows of a tile, each with its ``doc_id`` and current component (``piece``), and yields
# ID pairs that connect the components to be merged.
TileLinker = Callable[[pa.Table], Iterable[tuple[int, int]]]


def _to_edge_batch(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": pairs[:, 0], "root": pairs[:, 1]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into one star per component, rooted at its smallest node."""
    edges = [
        np.column_stack([column.to_numpy() for column in b.columns]) for b in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    yield _to_edge_batch(np.column_stack([nodes, nodes[roots]])[nodes != nodes[roots]])


def _find_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract edges within partitions of bounded size, then merge across partitions if needed."""
    num_partitions = math.ceil(edges.count() / edges_per_task)
    if num_partitions <= 1:
        return materialize(
            edges.coalesce(1).mapInArrow(_contract_edges, _EDGE_SCHEMA), "components"
        )
    star_edges = edges.repartition(num_partitions, "node", "root").mapInArrow(
        _contract_edges, _EDGE_SCHEMA
    )
    return connected_components(star_edges)


def _build_spanning_forests(tiles: DataFrame, linker: TileLinker) -> DataFrame:
    tile_keys = ("group", "row", "column")

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges: set[tuple[int, int]] = set()
        for tile in iter_sorted_groups(batches, *tile_keys):
            edges.update(linker(tile))
            if len(edges) >= 100_000:
                yield _to_edge_batch(np.array(sorted(edges), np.int64))
                edges.clear()
        if edges:
            yield _to_edge_batch(np.array(sorted(edges), np.int64))

    # Set the partition count explicitly: tiles are small in bytes but expensive to process.
    partitioned = tiles.repartition(shuffle_partitions(tiles), *tile_keys)
    return materialize(
        partitioned.sortWithinPartitions(*tile_keys, "doc_id").mapInArrow(
            link_partition, _EDGE_SCHEMA
        ),
        "links",
    )


def _block(num_blocks: Column, salt: Column) -> Column:
    return F.pmod(F.xxhash64("group", salt, "doc_id"), num_blocks)


def _assign_blocks(members: DataFrame, large_groups: Lookup, deals: int) -> DataFrame:
    """Hash large groups into blocks with ``deals`` different salts; small groups get one block."""
    num_rounds = F.when(F.col("blocks").isNull(), 1).otherwise(deals)
    return (
        large_groups.join(members, ["group"], "left")
        .withColumn("row", F.explode(F.sequence(F.lit(1), num_rounds)))
        .withColumn("column", _block(F.coalesce("blocks", F.lit(1)), F.col("row")))
        .select(*members.columns, "row", "column", F.col("doc_id").alias("piece"))
    )


def _find_disconnected_groups(members: DataFrame) -> Lookup:
    """Find the groups that still have more than one component.

    Returns each group's largest component (``main``) and the block counts outside and inside it.
    """
    largest_component = F.max(F.struct("load", "piece"))
    return Lookup.of(
        members.groupBy("group", "piece")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            largest_component.piece.alias("main"),
            F.ceil(F.sum("load") - largest_component.load)
            .cast("long")
            .alias("outside"),
            F.ceil(largest_component.load).cast("long").alias("inside"),
        )
        .filter(F.col("outside") > 0),
        "split-groups",
    )


def _build_tiles(members: DataFrame, disconnected_groups: Lookup) -> DataFrame:
    """Pair each block outside a group's largest component with every block in that group."""
    outside_blocks = F.col("outside")
    inside_blocks = F.col("inside")
    in_main_component = F.col("piece") == F.col("main")
    block_id = F.when(
        in_main_component, outside_blocks + _block(inside_blocks, F.lit(0))
    ).otherwise(_block(outside_blocks, F.lit(0)))
    num_tiles = F.when(in_main_component, outside_blocks).otherwise(
        outside_blocks + inside_blocks
    )
    return (
        disconnected_groups.join(members, ["group"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            *members.columns,
            F.least(block_id, "other").alias("row"),
            F.greatest(block_id, "other").alias("column"),
        )
    )


def link_within_groups(
    members: DataFrame,
    linker: TileLinker,
    deals: int = 1,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Map each linked non-root ``node`` to its ``root``, the smallest ID in its component.

    ``members`` is a materialized table with ``group``, ``doc_id``, ``load`` (the exact fraction of
    a block that the row occupies) and any columns that ``linker`` reads. ``deals`` is the number of
    block assignment rounds. Unless groups already overlap, as buckets do, use two rounds so that
    the blocks of a large group can connect before any tiles are built.
    """
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("load")).cast("long").alias("blocks")
    )
    large_groups = Lookup.of(block_counts.filter(F.col("blocks") > 1), "large-groups")
    roots = _find_components(
        _build_spanning_forests(_assign_blocks(members, large_groups, deals), linker),
        edges_per_task,
    )
    if not large_groups.count:
        return roots
    component_members = materialize(
        large_groups.join(members, ["group"], "left_semi")
        .join(roots.toDF("doc_id", "root"), "doc_id", "left")
        .select(*members.columns, F.coalesce("root", "doc_id").alias("piece")),
        "pieces",
    )
    disconnected_groups = _find_disconnected_groups(component_members)
    if not disconnected_groups.count:
        return roots
    return _find_components(
        roots.unionByName(
            _build_spanning_forests(
                _build_tiles(component_members, disconnected_groups), linker
            )
        ),
        edges_per_task,
    )
