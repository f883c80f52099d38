"""Split documents into equal-sized shards that co-locate linked documents, using balanced label propagation."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    expr,
    lit,
    md5,
    octet_length,
    row_number,
    shiftright,
    size,
    unhex,
    when,
    xxhash64,
)

from skyledger.llm.frames import (
    select_id_and_text,
    with_group_minimum,
    with_exclusive_prefix_sum,
)
from skyledger.operators.joins import fits_broadcast, join_lookup
from skyledger.workspace import materialize

MAX_SHARDS = 1024
LINKS_PER_SALT = 64

_MAX_SALTS = 4096
_MAX_SHARD_FRACTION = 0.9
_MAX_PASSES_WITHOUT_IMPROVEMENT = 2
_COPIES_PER_BATCH = 1_000_000
_PARTITIONS_PER_TASK = 32


def shard_documents(docs: DataFrame, shards: int, max_passes: int = 12) -> DataFrame:
    """Shard a corpus, co-locating identical texts. Groups larger than a shard are split into subgroups that fit.

    Returns ``doc_id``, ``text_bytes``, ``text_crc32``, ``shard`` and ``slot`` for each input row. Null text is treated
    as empty. Ids may be null or duplicated, and every row gets its own slot. The result does not depend on the
    input's partitioning or row order.
    """
    text = coalesce("text", lit("")).cast("binary")
    digests = select_id_and_text(docs).groupBy(
        "doc_id",
        octet_length(text).cast("long").alias("text_bytes"),
        crc32(text).alias("text_crc32"),
        unhex(md5(text)).alias("digest"),
    )
    replicated = _replicate_rows(digests.count())
    node_sql = "unhex(md5(concat_ws(':', doc_id, hex(digest), copy))) AS node"
    nodes = _coalesce_and_materialize(
        replicated.selectExpr("* EXCEPT (copy)", node_sql), "text-digests"
    )

    # There are always fewer oversized groups than shards, so they are safe to broadcast.
    capacity = max(1, math.ceil(nodes.count() / shards))
    n_subgroups = ceil(col("count") / (capacity * _MAX_SHARD_FRACTION)).alias("parts")
    oversized = (
        nodes.groupBy("digest")
        .count()
        .filter(col("count") > capacity)
        .select("digest", n_subgroups)
    )
    with_subgroup_counts = nodes.join(broadcast(oversized), "digest", "left")
    subgroup_sql = "binary(string(pmod(xxhash64(node), coalesce(parts, 1))))"
    members = with_subgroup_counts.selectExpr(
        "node", f"concat(digest, {subgroup_sql}) AS group"
    )
    grouped = with_group_minimum(
        members, "group", "node", "first_node", spread_by="node"
    )
    sharded = assign_shards(
        nodes, grouped.selectExpr("first_node AS a", "node AS b"), shards, max_passes
    )
    return sharded.drop("digest", "node")


def assign_shards(
    nodes: DataFrame, links: DataFrame, shards: int, max_passes: int = 12
) -> DataFrame:
    """Add a ``shard`` and a contiguous ``slot`` to rows with a unique ``node`` id, keeping the edge cut small.

    ``links`` holds edges ``a, b`` between those nodes. Duplicate edges add weight, and self-loops and nulls are
    ignored. Shard row counts differ by at most one. Linked nodes are first assigned round-robin. In each pass, every
    node then proposes a move to the shard with most of its neighbours. The highest-gain moves are accepted as far as
    spare capacity and outgoing moves allow. Isolated nodes fill the remaining slots. ``nodes`` is read several times.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"There must be 1 to {MAX_SHARDS} shards, since every pair of them has a quota."
        )
    nodes = nodes.drop("shard", "slot")
    n_nodes = nodes.count()
    capacity = n_nodes // shards + (np.arange(shards) < n_nodes % shards)

    symmetric = links.filter("a != b").selectExpr(
        "inline(array((a AS node, b AS other), (b AS node, a AS other)))"
    )
    edges = _coalesce_and_materialize(symmetric, "links")
    ranked = _with_global_rank(
        _coalesce_and_materialize(
            edges.groupBy("node").agg(count("*").alias("degree")), "degrees"
        )
    )
    placement = _coalesce_and_materialize(
        ranked.selectExpr("node", "degree", f"int(rank % {shards}) AS shard"),
        "first-placement",
    )
    n_linked = placement.count()
    spare_capacity = capacity - (
        n_linked // shards + (np.arange(shards) < n_linked % shards)
    )

    # Every pass places the same nodes, so one size check decides the join strategy for all passes.
    join_hint = "broadcast" if fits_broadcast(placement) else "merge"
    isolated = nodes.select("node").join(placement.hint(join_hint), "node", "anti")
    placement, spare_capacity = _propagate_labels(
        _salt_edges(edges, placement), placement, spare_capacity, max_passes, join_hint
    )
    isolated_placement = _with_global_rank(isolated).select(
        "node", _interval_index(col("rank"), spare_capacity).alias("shard")
    )
    slots = _with_group_rank(
        _coalesce_and_materialize(
            placement.select("node", "shard").union(isolated_placement), "placement"
        ),
        ["shard"],
    )
    return nodes.join(
        slots.selectExpr("node", "shard", "rank AS slot").hint("merge"), "node"
    )


def compute_move_quotas(demand: np.ndarray, spare_capacity: np.ndarray) -> np.ndarray:
    """Return how many proposed moves to allow between each pair of shards without exceeding any shard's capacity.

    Moves that form a cycle leave shard sizes unchanged. Spare capacity is modelled as an extra vertex that cycles can
    pass through, with an edge from each shard that has spare capacity and an edge to every shard.
    """
    shards = len(spare_capacity)
    quotas = np.minimum(demand, demand.T)
    previous_total = -1
    residual = np.zeros((shards + 1, shards + 1), np.int64)
    residual[:shards, :shards], residual[shards, :shards] = (
        demand - quotas,
        demand.sum(),
    )
    while quotas.sum() > previous_total:
        residual[:shards, shards] = (
            spare_capacity + quotas.sum(axis=1) - quotas.sum(axis=0)
        )
        for source, target in zip(*np.nonzero(demand - quotas)):
            while residual[source, target] and (
                return_path := _shortest_path(residual, target, source)
            ):
                cycle = tuple(zip(*pairwise([source, *return_path])))
                residual[cycle] -= residual[cycle].min()
        quotas, previous_total = demand - residual[:shards, :shards], quotas.sum()
    return quotas


def _shortest_path(adjacency: np.ndarray, start: int, goal: int) -> list[int]:
    predecessors = np.full(len(adjacency), -1)
    frontier = np.array([start])
    predecessors[start] = start
    while frontier.size and predecessors[goal] < 0:
        reached = np.flatnonzero(adjacency[frontier].any(axis=0) & (predecessors < 0))
        predecessors[reached] = frontier[
            adjacency[np.ix_(frontier, reached)].argmax(axis=0)
        ]
        frontier = reached
    path = [goal] if predecessors[goal] >= 0 else []
    while path and path[0] != start:
        path.insert(0, predecessors[path[0]])
    return path


def _propagate_labels(
    edges: DataFrame,
    placement: DataFrame,
    spare_capacity: np.ndarray,
    max_passes: int,
    join_hint: str,
) -> tuple[DataFrame, np.ndarray]:
    """Run label propagation and return the placement with the most uncut edges and its spare capacity per shard."""
    best = (placement, spare_capacity)
    max_uncut = -1
    best_pass = 0
    for pass_index in range(max_passes + 1):
        proposals = _coalesce_and_materialize(
            _propose_moves(edges, placement, pass_index, join_hint), "shard-wishes"
        )
        move_stats = proposals.groupBy(
            expr("gain > 0"), "may_move", "shard", "target"
        ).agg(count("*"), F.sum("uncut"))
        demand = np.zeros((2, len(spare_capacity), len(spare_capacity)), np.int64)
        uncut = 0
        for has_gain, may_move, shard, target, n_nodes, n_uncut in _coalesce_partitions(
            move_stats
        ).collect():
            demand[int(may_move), shard, target] += has_gain * n_nodes
            uncut += n_uncut
        if uncut > max_uncut:
            best = (proposals, spare_capacity)
            max_uncut = uncut
            best_pass = pass_index
        if (
            pass_index - best_pass == _MAX_PASSES_WITHOUT_IMPROVEMENT
            or not compute_move_quotas(demand.sum(axis=0), spare_capacity).any()
        ):
            break
        quotas = compute_move_quotas(demand[1], spare_capacity)
        placement = _apply_moves(proposals, demand[1], quotas)
        spare_capacity = spare_capacity + quotas.sum(axis=1) - quotas.sum(axis=0)
    return best


def _max_salt_sql() -> str:
    """Return SQL for a node's highest salt, with one salt per ``LINKS_PER_SALT`` edges and at most ``_MAX_SALTS``."""
    return f"least(degree div {LINKS_PER_SALT}, {_MAX_SALTS - 1})"


def _salt_edges(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    hubs = degrees.selectExpr("node", f"{_max_salt_sql()} + 1 AS salts").filter(
        "salts > 1"
    )
    with_salt_counts = join_lookup(edges, hubs, ["node"], "left")
    return with_salt_counts.selectExpr(
        "node", "other", "pmod(hash(other), coalesce(salts, 1)) AS salt"
    )


def _propose_moves(
    edges: DataFrame, placement: DataFrame, seed: int, join_hint: str
) -> DataFrame:
    """Return each node's ``shard``, the ``target`` shard with most of its neighbours, and the ``gain`` in uncut edges.

    Neighbours that move simultaneously could oscillate forever. To break the symmetry, each node gets a pseudorandom
    priority weighted by its degree, and ``may_move`` is true only if a neighbour in its target has a higher priority.
    """
    prioritized = placement.selectExpr(
        "*",
        f"degree * pow(2, xxhash64(node, {seed}) / pow(2, 63) * {seed + 0.1}) AS lot",
    )
    salted = prioritized.selectExpr(
        "node", "shard", "lot", f"explode(sequence(0, {_max_salt_sql()})) AS salt"
    )
    votes = edges.join(salted.hint(join_hint), ["node", "salt"]).selectExpr(
        "other AS node", "shard", "lot"
    )
    vote_counts = (
        votes.unionByName(
            prioritized.selectExpr("node", "shard", "lot AS own_lot"),
            allowMissingColumns=True,
        )
        .groupBy("node", "shard")
        .agg(
            count("lot").alias("votes"),
            F.max("lot").alias("lot"),
            F.max("own_lot").alias("own_lot"),
        )
    )
    candidates = vote_counts.groupBy("node").agg(
        expr("sum(votes) AS degree"),
        expr("max((votes, lot, shard)) AS best"),
        expr("max((own_lot, votes, shard)) AS own"),
    )
    return candidates.selectExpr(
        "node",
        "degree",
        "own.shard",
        "best.shard AS target",
        "own.votes AS uncut",
        "best.votes - own.votes AS gain",
        "best.lot > own.own_lot AS may_move",
    )


def _apply_moves(
    proposals: DataFrame, demand: np.ndarray, quotas: np.ndarray
) -> DataFrame:
    """Return the placement after applying the allowed moves. Moves are ranked by gain only if a quota is exceeded."""
    is_candidate = expr("gain > 0 AND may_move")
    if np.array_equal(demand, quotas):
        return proposals.select(
            "node",
            "degree",
            when(is_candidate, col("target")).otherwise(col("shard")).alias("shard"),
        )
    sources, targets = np.nonzero(demand)
    quota_table = pa.table(
        {"shard": sources, "target": targets, "quota": quotas[sources, targets]}
    )
    # The high bits sort by descending bit length of the gain, and the low bits break ties by node hash.
    sort_key = expr(
        "shiftleft(bigint(32 - length(bin(gain))), 58) | shiftrightunsigned(xxhash64(node), 6)"
    )
    ranked = _with_group_rank(
        proposals.filter(is_candidate), ["shard", "target"], sort_key
    )
    with_quotas = ranked.join(
        broadcast(proposals.sparkSession.createDataFrame(quota_table)),
        ["shard", "target"],
    )
    candidate_placement = with_quotas.selectExpr(
        "node", "degree", "if(rank < quota, target, shard) AS shard"
    )
    return (
        proposals.filter(~is_candidate)
        .select("node", "degree", "shard")
        .union(candidate_placement)
    )


def _replicate_rows(counts: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times with a ``copy`` index. Large counts are expanded in batches across tasks."""
    batches = counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {_COPIES_PER_BATCH})) AS first"
    )
    repartitioned = batches.repartition("doc_id", "digest", "first")
    copy_sql = f"explode(sequence(first, least(first + {_COPIES_PER_BATCH}, count) - 1)) AS copy"
    return repartitioned.selectExpr("* EXCEPT (count, first)", copy_sql)


def _with_group_rank(
    df: DataFrame, keys: list[str], sort_key: Column | None = None
) -> DataFrame:
    """Add each node's zero-based ``rank`` within its group, ordered by ``sort_key`` (the node hash by default)."""
    with_sort_key = df.withColumn(
        "turn", xxhash64("node") if sort_key is None else sort_key
    )
    return with_exclusive_prefix_sum(
        with_sort_key, keys, ["turn", "node"], lit(1), "rank"
    )


def _with_global_rank(df: DataFrame) -> DataFrame:
    """Add each node's zero-based global ``rank``, ordered by node hash. ``df`` is read twice and shuffled once.

    Hashes are bucketed by range, with at most two buckets per shuffle partition. The driver computes offsets from the
    bucket sizes, and each bucket is then sorted independently.
    """
    node_hash = xxhash64("node")
    bucketed = df.withColumn(
        "part", shiftright(node_hash, 64 - _get_num_shuffle_partitions(df).bit_length())
    )
    buckets = (
        _coalesce_partitions(bucketed.groupBy("part").count()).toArrow().sort_by("part")
    )
    sizes = buckets["count"].to_numpy()
    offsets = df.sparkSession.createDataFrame(
        pa.table({"part": buckets["part"], "before": sizes.cumsum() - sizes})
    )
    rank = (
        col("before")
        + row_number().over(Window.partitionBy("part").orderBy(node_hash, "node"))
        - 1
    )
    return bucketed.join(broadcast(offsets), "part").select(
        *df.columns, rank.alias("rank")
    )


def _coalesce_and_materialize(df: DataFrame, purpose: str) -> DataFrame:
    return materialize(_coalesce_partitions(df), purpose)


def _coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce several partitions into each task, without going below one task per core.

    The session's shuffle partitions are sized for text. With only ids, each is too small for its own task and file.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        max(cores, _get_num_shuffle_partitions(df) // _PARTITIONS_PER_TASK)
    )


def _get_num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _interval_index(value: Column, widths: np.ndarray) -> Column:
    """Return the index of the interval containing ``value``, given consecutive intervals of ``widths`` from 0."""
    return size(F.filter(lit(np.cumsum(widths).tolist()), lambda end: end <= value))
