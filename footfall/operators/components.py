"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass maps every node to a representative: the node with the lowest hash among itself and its
neighbours. This removes a constant fraction of the nodes regardless of topology, so even a long
chain needs only a logarithmic number of passes, each on a smaller graph. Representatives are
selected with an aggregation, so high-degree nodes cannot overload a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.runtime.scratch import materialize, materialize_if_large


def connected_components(edges: DataFrame, passes_by_value: int = 0) -> DataFrame:
    """Return (node, component) for each node connected to another by `edges` (a, b).

    Each component is identified by one of its nodes. The first `passes_by_value` passes select the
    smallest node by value instead of by hash, which immediately contracts stars centred on such nodes.
    """
    edges = materialize(_deduplicate_edges(edges))
    mappings = []
    while not edges.isEmpty():
        seed = None if len(mappings) < passes_by_value else len(mappings)
        representatives = materialize_if_large(_choose_representatives(edges, seed))
        mappings.append(representatives)
        edges = materialize(
            _deduplicate_edges(
                _map_to_representatives(
                    _map_to_representatives(edges, "a", representatives),
                    "b",
                    representatives,
                )
            )
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for representatives in reversed(mappings):
        components = _map_to_representatives(
            representatives, "component", materialize_if_large(components)
        )
    return components.select("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int | None) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        node_hash = F.lit(0) if seed is None else F.xxhash64(F.lit(seed), node_col)
        return F.struct(node_hash.alias("hash"), F.col(node_col).alias("node"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _map_to_representatives(
    df: DataFrame, node_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its representative, leaving unmapped nodes unchanged."""
    joined = df.join(
        representatives.select("node", "component").toDF(node_col, "_leader"),
        node_col,
        "left",
    )
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")
