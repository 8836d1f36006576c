"""Graph jobs over a co-membership graph: vertices that share a group are linked.

Inputs are ``members(group, vertex)`` rows and ``names(vertex_id, name)``.  Every ordered
pair of rows of one group with different vertices counts as a directed edge, repeats
included, so a vertex's out-degree equals its in-degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators import graph as g


def most_least_connected(members: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """Ten most and ten least connected named vertices."""
    return g.top_and_bottom_k(g.co_membership_connections(members), names, "connections", k)


def top_degree_vertices(members: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """Named vertices with the highest in-degree plus out-degree."""
    return g.top_degrees(g.co_membership_degrees(members), names, k)


def vertex_influence(members: DataFrame, names: DataFrame) -> DataFrame:
    """The influence of every named vertex; one without edges has the least there is."""
    found = names.join(g.co_membership_influence(members), "vertex_id", "left")
    return found.select("vertex_id", "name", F.coalesce("influence", F.lit(0.15)).alias("influence"))


def bfs_hop_distances(members: DataFrame, names: DataFrame, root: int, max_hops: int = 10) -> DataFrame:
    """Hops from ``root`` for every named vertex (null beyond ``max_hops`` or unreachable)."""
    return g.hop_distances(g.bfs_co_membership(members, root, max_hops), names)


def degrees_of_separation(members: DataFrame, root: int, target: int, max_hops: int = 10) -> DataFrame:
    """Hops from ``root`` to ``target``; the search stops once the target is reached."""
    reached = g.bfs_co_membership(members, root, max_hops, target=target)
    return g.degrees_of_separation(reached, root, target)


def extreme_vertices(members: DataFrame) -> tuple[int | None, int | None]:
    """Smallest and largest vertex id (one aggregate row)."""
    row = members.agg(F.min("vertex"), F.max("vertex")).first()
    return row[0], row[1]
