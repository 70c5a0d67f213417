"""Graph algorithms over edge DataFrames, iterated as Spark jobs.

Both algorithms keep their state as a DataFrame with one row per node and
iterate joins and aggregations; nothing is collected to the driver except one
convergence number per round.  Lineage is cut by tables
(written under the session's checkpoint directory), so a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakebatch.sources import stored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``nodes`` has one column ``id``; ``edges`` has ``src``, ``dst`` (undirected,
    either direction).  Each round every node takes the smallest label among
    itself and its neighbours, then jumps to its label's label (pointer
    jumping), which shortens long chains in logarithmic rounds.  Labels only
    decrease and always name a node of the same component, so the loop ends at
    a fixpoint, where every component carries its minimum id.  Returns
    ``(id, component)``.

    Each stored round keeps the previous label beside the new one, so
    convergence is one scan of that table.  A node with very many neighbours
    is a minimum per key, which partial aggregation absorbs before the shuffle.
    """
    # Both directions of every edge; repeated edges cannot change a minimum,
    # so no distinct (and no shuffle) is needed before the checkpoint.
    und = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
           .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
           .where(F.col("a") != F.col("b"))).checkpoint()
    labels = stored(nodes.select("id", F.col("id").alias("label")).distinct(), "labels")
    moved = True
    while moved:
        via_edges = (und.join(labels.select("id", "label"), und.a == labels.id)
                     .groupBy(F.col("b").alias("id")).agg(F.min("label").alias("nb")))
        step = (labels.join(via_edges, "id", "left")
                .select("id", F.col("label").alias("old"),
                        F.least("label", F.coalesce("nb", "label")).alias("label")))
        hop = step.select(F.col("id").alias("_l"), F.col("label").alias("_ll"))
        labels = stored(step.join(hop, step.label == hop._l, "left")
                        .select("id", "old", F.least("label", F.coalesce("_ll", "label")).alias("label")), "labels")
        moved = not labels.where(F.col("label") != F.col("old")).isEmpty()
    return labels.select("id", F.col("label").alias("component"))


def damped_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
                tol: float = 1e-7) -> DataFrame:
    """Weighted PageRank with dangling-node mass spread evenly.

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst``, ``w`` (positive weight,
    no self loops).  Scores sum to 1 and satisfy
    ``r(v) = (1-d)/N + d * (sum_a r(a) w(a,v) / W(a) + sum_{W(a)=0} r(a) / N)``.
    Iterates until the scores are within ``tol / N`` of the fixpoint, so ``tol``
    is relative to the mean score whatever the number of nodes ``N``.
    Each round shrinks the change by ``d``, so the loop always ends.  Returns
    ``(id, score)``.

    Each round is checkpointed as ``(id, dangling, r, old)``; the dangling mass
    and the change come from one aggregation over that small table.  Every
    round reads the previous one twice, so only a reliable checkpoint (not
    caching) keeps the plan from growing; a lost executor recomputes one round.
    The remaining error of the scores' sum after stopping is at most
    ``tol / N``, and so at most ``tol`` times the mean score for any node.
    """
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    norm = (edges.join(out_w, "src")
            .select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))).checkpoint()
    ids = nodes.select("id").distinct()
    has_out = out_w.select(F.col("src").alias("id"), F.lit(False).alias("dangling"))
    ranks = (ids.join(has_out, "id", "left")
             .select("id", F.coalesce("dangling", F.lit(True)).alias("dangling"))).checkpoint()
    n = ranks.count()
    if n == 0:
        return ranks.select("id", F.lit(0.0).alias("score"))
    ranks = ranks.select("id", "dangling", F.lit(1.0 / n).alias("r"),
                         F.lit(None).cast("double").alias("old")).checkpoint()
    stop = tol / n * (1.0 - damping) / damping
    dangling = ranks.where("dangling").agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
    delta = 2.0
    # Below 1e-13 only the rounding of the sums still moves.
    while delta > max(stop, 1e-13):
        cur = ranks.select("id", "r")
        flow = (norm.join(cur, norm.src == cur.id)
                .groupBy("dst").agg(F.sum(F.col("r") * F.col("p")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(flow, ranks.id == flow.dst, "left")
               .select("id", "dangling",
                       (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("r"),
                       F.col("r").alias("old")))
        ranks = new.checkpoint()
        stats = ranks.agg(F.sum(F.abs(F.col("r") - F.col("old"))).alias("delta"),
                          F.coalesce(F.sum(F.when(F.col("dangling"), F.col("r"))), F.lit(0.0))
                          .alias("dangling")).first()
        dangling, delta = stats["dangling"], stats["delta"]
    return ranks.select("id", F.col("r").alias("score"))
