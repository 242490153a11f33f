"""Graph algorithms implemented as iterative joins and aggregations.

Edges have ``src`` and ``dst`` columns, plus ``weight`` where needed. Node ids can be any orderable
type. Messages are combined map-side before the shuffle, so high-degree nodes are not a bottleneck.
State is checkpointed every few iterations to truncate lineage and survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.parquet import materialize, materialize_with_metric

_CHECKPOINT_INTERVAL = 5


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    Iteratively solves ``x = 1 + damping * (sum of incoming contributions)``. Uniformly
    redistributing the rank of dangling nodes only scales the solution, so the final normalization
    accounts for it. The relative error of each ``x`` is bounded by the largest change in the last
    iteration, which gives a convergence criterion that holds for every node.

    Joins use shuffle hash hints. Materialized edges repeat their node ids, so Spark greatly
    underestimates their size and would otherwise collect and rebroadcast them after each checkpoint.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = (
        edges.groupBy("src").agg(F.sum("weight").alias("total")).hint("shuffle_hash")
    )
    normalized = edges.join(out_weights, "src").selectExpr(
        "src", "dst", "weight / total AS share"
    )
    # Zero-weight self-loops keep every node in the state and expose its previous value.
    nodes = edges.selectExpr("explode(array(src, dst)) AS src").distinct()
    links = materialize(
        normalized.unionByName(nodes.selectExpr("src", "src AS dst", "0D AS share"))
    )

    ranks = (
        links.filter("src = dst")
        .selectExpr("src", f"{1 / (1 - damping)}D AS x")
        .distinct()
    )
    max_delta = float("inf")
    while max_delta > tolerance / (2 + tolerance):
        for _ in range(_CHECKPOINT_INTERVAL):
            ranks = (
                links.join(ranks.hint("shuffle_hash"), "src")
                .groupBy("dst")
                .agg(
                    F.expr(f"1 + {damping}D * sum(x * share) AS x"),
                    F.expr("max(if(src = dst, x, NULL)) AS x_before"),
                )
                .withColumnRenamed("dst", "src")
            )
        ranks, max_delta = materialize_with_metric(
            ranks, F.expr("max(abs(x - x_before))")
        )
    score = F.col("x") / ranks.agg(F.sum("x")).scalar()
    return ranks.select(F.col("src").alias("node"), score.alias("score"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative member of its ``component``. Edges are undirected.

    Each iteration contracts the graph by merging every node into the lowest-hash node among itself
    and its neighbours. This takes a logarithmic number of iterations, even for long chains
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    remaining_edges, edge_count = materialize_with_metric(
        _simplify_edges(edges), F.count("*")
    )
    while edge_count:
        priority = F.xxhash64("dst", F.lit(len(mappings)))
        mapping = materialize(
            remaining_edges.selectExpr(
                "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
            )
            .groupBy("src")
            .agg(F.min_by("dst", F.struct(priority, "dst")).alias("target"))
        )
        mappings.append(mapping)
        contracted = _relabel(_relabel(remaining_edges, "src", mapping), "dst", mapping)
        remaining_edges, edge_count = materialize_with_metric(
            _simplify_edges(contracted), F.count("*")
        )

    labelled_nodes = nodes.withColumn("component", F.col("node"))
    if not mappings:
        return labelled_nodes
    # Later mappings are smaller, so compose them in reverse order and join the nodes only once.
    composed_mapping = mappings.pop()
    while mappings:
        composed_mapping = _relabel(mappings.pop(), "target", composed_mapping)
    return _relabel(labelled_nodes, "component", composed_mapping)


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Assign each ``node`` a ``label`` using synchronous, weighted label propagation.

    ``edges`` must contain each edge in both directions. Nodes start with their own id, then adopt
    the label with the highest total weight among their neighbours, breaking ties by lowest label.
    Each node gets a self-loop with its maximum edge weight to prevent pairs from oscillating.
    """
    self_votes = edges.groupBy("src").agg(F.max("weight").alias("weight"))
    votes = materialize(edges.unionByName(self_votes.withColumn("dst", F.col("src"))))
    labels = votes.filter("src = dst").selectExpr("src", "src AS label")
    for iteration in range(1, iterations + 1):
        labels = (
            votes.join(labels, "src")
            .groupBy("dst", "label")
            .agg(F.sum("weight").alias("support"))
            .groupBy(F.col("dst").alias("src"))
            .agg(F.expr("min_by(label, struct(-support, label)) AS label"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            labels = materialize(labels)
    return labels.withColumnRenamed("src", "node")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    canonical_edges = edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return canonical_edges.filter("src != dst").distinct()


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` using ``mapping``, leaving unmapped ids unchanged."""
    return (
        df.join(
            mapping.toDF("_merged", "_into"), F.col(column) == F.col("_merged"), "left"
        )
        .withColumn(column, F.coalesce("_into", column))
        .drop("_merged", "_into")
    )
