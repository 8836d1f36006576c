"""Graph degrees and breadth-first hop distances.

Two graph shapes are supported:

* an explicit directed edge list ``(src, dst)`` (repeated edges allowed), and
* a co-membership graph given as ``(group, vertex)`` rows, where every ordered pair of
  rows of one group with different vertices is an edge.  Degrees and searches on it never
  materialize those pairs: a degree is a sum of ``c * (n - c)`` terms from per-group
  counts, and one search hop goes vertex -> groups -> vertices through two joins, so a
  very large group costs rows, not rows squared.

The search expands only the vertices first reached in the previous round and prunes groups
already expanded.  Every round is stored, which keeps the lineage short and tells the planner
how large it is.  The co-membership rows are reduced and stored once before the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.relational import top_k
from tributary.session import stored


# ------------------------------------------------------------------------------ degrees


def connection_counts(lines: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Adjacency lines ``[v, n1, n2, ...]``: per first id, the sum of (ids on the line - 1).
    Repeats count and a lone id gives 0."""
    return (lines.select(F.col(ids_col)[0].alias("vertex_id"), (F.size(ids_col) - 1).alias("n"))
            .groupBy("vertex_id").agg(F.sum("n").cast("bigint").alias("connections")))


def edge_degrees(edges: DataFrame) -> DataFrame:
    """In-degree plus out-degree of every vertex of an edge list."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex_id"))
    return ends.groupBy("vertex_id").agg(F.count(F.lit(1)).alias("degree"))


def _group_vertex_counts(members: DataFrame) -> DataFrame:
    """Per (group, vertex): c, the vertex's rows in the group, and n, the group's rows."""
    m = members.where(F.col("group").isNotNull() & F.col("vertex").isNotNull())
    c = m.groupBy("group", "vertex").agg(F.count(F.lit(1)).alias("c"))
    n = c.groupBy("group").agg(F.sum("c").alias("n"))
    return c.join(n, "group")


def co_membership_connections(members: DataFrame) -> DataFrame:
    """Per vertex, the sum over its rows of the rows of the same group holding another vertex."""
    gc = _group_vertex_counts(members)
    return (gc.groupBy(F.col("vertex").alias("vertex_id"))
            .agg(F.sum(F.col("c") * (F.col("n") - F.col("c"))).cast("bigint").alias("connections")))


def co_membership_degrees(members: DataFrame) -> DataFrame:
    """In-degree plus out-degree in the co-membership graph (both equal the connections)."""
    conn = co_membership_connections(members)
    return conn.select("vertex_id", (F.col("connections") * 2).alias("degree"))


def top_degrees(degrees: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The k named vertices of highest degree (ties by id); vertices without a name or an edge drop out first."""
    named = degrees.where("degree > 0").join(names, "vertex_id", "inner")
    return top_k(named, [F.col("degree").desc(), F.col("vertex_id").asc()], k).select(
        "rank", "vertex_id", "name", "degree")


def top_and_bottom_k(metric: DataFrame, names: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The k most and k least connected named vertices, labelled by ``end``."""
    named = metric.join(names, "vertex_id", "inner")
    most = top_k(named, [F.col(col).desc(), F.col("vertex_id").asc()], k).withColumn("end", F.lit("most"))
    least = top_k(named, [F.col(col).asc(), F.col("vertex_id").asc()], k).withColumn("end", F.lit("least"))
    return most.unionByName(least).select("end", "rank", "vertex_id", "name", col)


# ---------------------------------------------------------------------------- influence


def co_membership_influence(members: DataFrame, passed_on: float = 0.85, tolerance: float = 1e-4, most_rounds: int = 300) -> DataFrame:
    """How much each vertex matters, where links from vertices that matter count for more.

    Every vertex has ``1 - passed_on`` of its own and gets ``passed_on`` of what others hand on; each
    hands its influence on in equal parts over its edges.  Rounds repeat until no value would still
    change by more than a share of ``tolerance``.  As in the other measures, edges stay implicit: a
    group collects what its members hand on, and each member gets that without its own part.
    """
    valid = members.where(F.col("group").isNotNull() & F.col("vertex").isNotNull())
    m = stored(valid.groupBy("group", "vertex").agg(F.count("*").alias("c")), "members")
    gc = m.join(m.groupBy("group").agg(F.sum("c").alias("n")), "group")
    ends = stored(gc.groupBy("vertex").agg(F.sum(F.col("c") * (F.col("n") - F.col("c"))).cast("double").alias("edges"),
                                           F.sum(F.col("c") * F.col("c")).cast("double").alias("own")), "edges")
    linked, edges = ends.agg(F.count_if(F.col("edges") > 0), F.sum("edges")).first()
    # In a graph whose edges all have a counterpart, influence is near a vertex's share of the edges.
    start = F.col("edges") * (linked / edges if edges else 0.0) * passed_on + (1 - passed_on)
    now = stored(ends.withColumn("influence", start), "influence")
    for _ in range(most_rounds):
        part = F.when(F.col("edges") > 0, F.col("influence") / F.col("edges")).otherwise(0.0)
        given = m.join(now.select("vertex", part.alias("part")), "vertex").groupBy("group").agg(F.sum(F.col("c") * F.col("part")).alias("given"))
        got = m.join(given, "group").groupBy("vertex").agg(F.sum(F.col("c") * F.col("given")).alias("got"))
        after = (1 - passed_on) + passed_on * F.greatest(F.col("got") - F.col("own") * part, F.lit(0.0))
        now = stored(now.join(got, "vertex").select("vertex", "edges", "own", after.alias("influence"), F.abs(after / F.col("influence") - 1).alias("change")), "influence")
        change = now.agg(F.max("change")).first()[0] or 0.0
        if change * passed_on / (1 - passed_on) < tolerance:
            break
    return now.select(F.col("vertex").alias("vertex_id"), "influence")


# ------------------------------------------------------------------------------- search


def _bfs(expand, root, max_hops: int, spark, target=None) -> DataFrame:
    """Generic frontier loop; ``expand(frontier, state, hop)`` gives vertices one hop further.

    Each round's new vertices are stored; the visited set is their union.
    """
    rounds = [spark.createDataFrame([(root, 0)], "vertex_id long, hops int")]
    frontier = rounds[0].select("vertex_id")
    state = {}
    for hop in range(1, max_hops + 1):
        visited = rounds[0].select("vertex_id")
        for r in rounds[1:]:
            visited = visited.unionByName(r.select("vertex_id"))
        nxt = stored(expand(frontier, state, hop).join(visited, "vertex_id", "left_anti").distinct()
                     .select("vertex_id", F.lit(hop).alias("hops")), "hop")
        if nxt.isEmpty():
            break
        rounds.append(nxt)
        frontier = nxt.select("vertex_id")
        if target is not None and not nxt.where(F.col("vertex_id") == target).isEmpty():
            break
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out


def bfs_edges(edges: DataFrame, root, max_hops: int = 10, target=None) -> DataFrame:
    """Fewest directed edges from ``root`` to each vertex reached within ``max_hops``."""
    def expand(frontier, state, hop):
        return edges.join(frontier.withColumnRenamed("vertex_id", "src"), "src").select(F.col("dst").alias("vertex_id"))
    return _bfs(expand, root, max_hops, edges.sparkSession, target)


def bfs_co_membership(members: DataFrame, root, max_hops: int = 10, target=None) -> DataFrame:
    """Hop distances in a co-membership graph: one hop is vertex -> shared group -> vertex.

    Groups expanded in an earlier round are skipped, since all their vertices were reached
    then.
    """
    spark = members.sparkSession
    m = stored(members.where(F.col("group").isNotNull() & F.col("vertex").isNotNull()).select("group", "vertex").distinct(), "members")

    def expand(frontier, state, hop):
        groups = m.join(frontier.withColumnRenamed("vertex_id", "vertex"), "vertex").select("group").distinct()
        seen = state.get("groups", [])
        if seen:
            expanded = seen[0]
            for s in seen[1:]:
                expanded = expanded.unionByName(s)
            groups = groups.join(expanded, "group", "left_anti")
        groups = stored(groups, "groups")
        state.setdefault("groups", []).append(groups)
        return m.join(groups, "group").select(F.col("vertex").alias("vertex_id"))
    return _bfs(expand, root, max_hops, spark, target)


def hop_distances(reached: DataFrame, names: DataFrame) -> DataFrame:
    """Every named vertex with its hops, null when not reached."""
    return names.join(reached, "vertex_id", "left").select("vertex_id", "name", F.col("hops").cast("int"))


def degrees_of_separation(reached: DataFrame, root, target) -> DataFrame:
    """One row: root, target and the target's hops (null when not reached)."""
    spark = reached.sparkSession
    t = spark.createDataFrame([(root, target)], "root_id long, target_id long")
    return t.join(reached, t.target_id == reached.vertex_id, "left").select(
        "root_id", "target_id", F.col("hops").cast("int"))
