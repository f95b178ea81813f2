"""The scheduled route network as a graph: degrees, hop distances, components, PageRank.

Edges are (origin_id, destination_id) pairs of schedule rows with both ids present and
different, weighted by their number of rows. Iterative algorithms run as a sequence of
DataFrame joins and aggregates over the edge list; each round's result is checkpointed to
the shared checkpoint folder so plans stay short and a lost executor does not replay every
round. The driver only reads one number per round to decide whether to stop.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.sources.storage import cut_lineage


def route_edges(schedule: DataFrame) -> DataFrame:
    """(src, dst, weight) of the directed route network."""
    return (
        schedule.where(
            F.col("origin_id").isNotNull()
            & F.col("destination_id").isNotNull()
            & (F.col("origin_id") != F.col("destination_id"))
        )
        .groupBy(F.col("origin_id").alias("src"), F.col("destination_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def network_nodes(airports: DataFrame, edges: DataFrame) -> DataFrame:
    """Every airport id plus every route endpoint (unknown ids included), as ``airport_id``."""
    return (
        airports.select("airport_id")
        .unionByName(edges.select(F.col("src").alias("airport_id")))
        .unionByName(edges.select(F.col("dst").alias("airport_id")))
        .distinct()
    )


def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct destinations and origins, departures and arrivals of every node."""
    out = edges.groupBy(F.col("src").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("weight").alias("departures")
    )
    inc = edges.groupBy(F.col("dst").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("in_degree"), F.sum("weight").alias("arrivals")
    )
    return nodes.join(out, "airport_id", "left").join(inc, "airport_id", "left").select(
        "airport_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("out_degree", "in_degree", "departures", "arrivals")],
    )


def busiest_origin(schedule: DataFrame) -> DataFrame:
    """The origin_id with most schedule rows, ties by smaller id (one row, ``airport_id``)."""
    return (
        schedule.where(F.col("origin_id").isNotNull())
        .groupBy("origin_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "origin_id")
        .limit(1)
        .select(F.col("origin_id").alias("airport_id"))
    )


def hop_distances(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first search: fewest directed legs from ``sources`` (``airport_id``) to every
    reachable node, as (airport_id, hops). Unreachable nodes are absent."""
    links = cut_lineage(edges.select("src", "dst").distinct())
    reached = cut_lineage(sources.select("airport_id", F.lit(0).alias("hops")))
    frontier = reached
    for k in count(1):
        step = (
            frontier.join(links, frontier["airport_id"] == links["src"])
            .select(F.col("dst").alias("airport_id"))
            .distinct()
            .join(reached, "airport_id", "left_anti")
            .withColumn("hops", F.lit(k))
        )
        step = cut_lineage(step)
        if step.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(step))
        frontier = step
    return reached.select("airport_id", F.col("hops").cast("int"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected components by minimum-label propagation: (airport_id, component_id,
    component_size), component_id being the smallest id in the component."""
    undirected = cut_lineage(
        edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    )
    labels = cut_lineage(nodes.select("airport_id", F.col("airport_id").alias("label")))
    while True:
        offered = labels.join(undirected, labels["airport_id"] == undirected["src"]).select(
            F.col("dst").alias("airport_id"), "label"
        )
        updated = labels.unionByName(offered).groupBy("airport_id").agg(F.min("label").alias("label"))
        updated = cut_lineage(updated)
        changed = updated.join(labels.withColumnRenamed("label", "old"), "airport_id").where(
            F.col("label") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "airport_id", F.col("label").alias("component_id"), "component_size"
    )


def _affine(c: DataFrame, y: DataFrame, op: DataFrame) -> DataFrame:
    """c + op(y) with a single aggregate: op's contributions y(src) * share(src -> dst) are
    unioned with c and summed per node."""
    flow = y.join(op, y["airport_id"] == op["src"]).select(
        F.col("_dst").alias("airport_id"), (F.col("y") * F.col("share")).alias("y")
    )
    return c.unionByName(flow).groupBy("airport_id").agg(F.sum("y").alias("y"))


def _square(op: DataFrame) -> DataFrame:
    """The operator applied twice, as an edge list: sum over m of share(s -> m) * share(m -> t)."""
    first = op.select(F.col("src"), F.col("_dst").alias("_mid"), F.col("share").alias("_a"))
    second = op.select(F.col("src").alias("_mid"), F.col("_dst"), F.col("share").alias("_b"))
    return first.join(second, "_mid").groupBy("src", "_dst").agg(F.sum(F.col("_a") * F.col("_b")).alias("share"))


def _square_cost(op: DataFrame) -> int:
    """Number of products :func:`_square` would form: sum over nodes of in-degree * out-degree."""
    ins = op.groupBy(F.col("_dst").alias("_n")).agg(F.count(F.lit(1)).alias("_in"))
    outs = op.groupBy(F.col("src").alias("_n")).agg(F.count(F.lit(1)).alias("_out"))
    return ins.join(outs, "_n").agg(F.sum(F.col("_in") * F.col("_out")).alias("c")).first()["c"] or 0


def _combine(a: DataFrame, b: DataFrame, wa: float, wb: float) -> DataFrame:
    """wa * a + wb * b for two vectors over the same nodes."""
    return a.join(b.withColumnRenamed("y", "_b"), "airport_id").select(
        "airport_id", (F.lit(wa) * F.col("y") + F.lit(wb) * F.col("_b")).alias("y")
    )


def _l1(v: DataFrame) -> float:
    return v.agg(F.sum(F.abs("y")).alias("n")).first()["n"] or 0.0


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_square_products: int = 5_000_000, rounds_per_cut: int = 4, first_check: int = 4,
             check_every: int = 3) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling nodes spreading their rank evenly:
    rank(v) = (1 - d) / N + d * (sum over u->v of rank(u) * w(u,v) / W(u) + dangling mass / N).

    Teleport and dangling mass are both spread uniformly, so the rank vector is y / sum(y) for
    the fixed point of y = 1 + A y with A = d P, P holding only the real edges (w / W). The
    operator is squared while that costs at most ``max_square_products`` products (checked from
    degree counts), giving y = c + A^s y with s steps per round; each round is one join and
    one aggregate.

    Convergence: the iteration error shrinks by the dominant eigenvalue of A^s each round, so
    every few rounds the last two differences estimate it and the vector is extrapolated
    geometrically. A candidate is accepted only on a residual bound: with r = c + A^s y - y,
    ||y - y*|| <= ||r|| / (1 - d^s), which bounds the error of the normalized ranks in L1 by
    2 ||r|| / ((1 - d^s) N); a rejected candidate restarts the iteration from it. Without
    acceptance the plain iteration stops after the number of steps that the a priori bound
    2 d^K / (1 - d) guarantees for ``tol``; after a restart it stops when the residual bound holds.
    """
    import math

    n = nodes.count()
    terms = max(1, math.ceil(math.log(tol * (1.0 - damping) / 2.0) / math.log(damping)))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    op = cut_lineage(
        edges.join(out_w, "src").select("src", F.col("dst").alias("_dst"),
                                        (F.lit(damping) * F.col("weight") / F.col("_out")).alias("share"))
    )
    c = cut_lineage(nodes.select("airport_id", F.lit(1.0).alias("y")))
    steps = 1
    while 2 * steps <= terms and _square_cost(op) <= max_square_products:
        c = cut_lineage(_affine(c, c, op))
        op = cut_lineage(_square(op))
        steps *= 2
    contraction = damping ** steps

    def accepted(candidate):
        nxt = cut_lineage(_affine(c, candidate, op))
        residual = _l1(_combine(nxt, candidate, 1.0, -1.0))
        return nxt, 2.0 * residual / ((1.0 - contraction) * n) < tol

    y = c
    history = [y]  # the last three iterates since the last restart
    since = 0  # rounds since the last restart
    covered = steps
    restarted = converged = False
    while covered < terms:
        y = _affine(c, y, op)
        covered += steps
        since += 1
        checking = since >= first_check and (since - first_check) % check_every == 0
        if checking or since % rounds_per_cut == 0:
            y = cut_lineage(y)
        history = (history + [y])[-3:]
        if checking:
            y2, y1, y0 = (h.withColumnRenamed("y", name) for h, name in zip(history, ("_y2", "_y1", "_y0")))
            norms = y2.join(y1, "airport_id").join(y0, "airport_id").agg(
                F.sum(F.abs(F.col("_y1") - F.col("_y2"))).alias("n0"),
                F.sum(F.abs(F.col("_y0") - F.col("_y1"))).alias("n1"),
            ).first()
            n0, n1 = norms["n0"] or 0.0, norms["n1"] or 0.0
            if n1 == 0.0:
                converged = True
                break
            lam = n1 / n0 if n0 > 0 else 1.0
            if lam < 1.0:
                # history[-1] + (history[-1] - history[-2]) * lam / (1 - lam), from the written iterates
                candidate = _combine(history[-1], history[-2], 1.0 / (1.0 - lam), -lam / (1.0 - lam))
                y, ok = accepted(candidate)
                if ok:
                    converged = True
                    break
                history, since, restarted = [y], 0, True
    # After a restart from a rejected candidate the a priori count no longer bounds the error:
    # keep iterating until the residual bound holds.
    while restarted and not converged:
        y, converged = accepted(y)
    total = y.agg(F.sum("y").alias("_t")).withColumn("_one", F.lit(1))
    return y.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(  # one-row total
        "airport_id", (F.col("y") / F.col("_t")).alias("rank")
    )
