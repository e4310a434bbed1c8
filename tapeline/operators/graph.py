"""Weighted PageRank over the ticker co-mention graph, as DataFrame rounds.

Each node row carries its outgoing edge shares (a static table built
once).  A round explodes every node's rank into contributions to its
neighbours plus a row for itself and sums them per node -- the
message-passing form of the power method -- so a round reads the previous
ranks once.  Several rounds are planned together; then the rank table is
checkpointed to the shared folder and the last round's change is
checked, so the lineage stays a few rounds deep and a lost executor
recomputes at most those rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.session import shared_dir

_EDGES = "array<struct<dst:string,share:double>>"


def _round(ranks: DataFrame, n: int, damping: float) -> DataFrame:
    """One power-method round over ``node, rank, degree, out`` rows."""
    everything = Window.partitionBy()
    with_d = ranks.withColumn(
        "_d", F.sum(F.when(F.col("degree") == 0, F.col("rank")).otherwise(F.lit(0.0))).over(everything)
    )
    own = F.array(
        F.struct(
            F.col("node").alias("to"),
            F.lit(0.0).alias("c"),
            F.col("rank").alias("old"),
            F.col("degree").alias("degree"),
            F.col("out").alias("out"),
        )
    )
    sent = F.transform(
        "out",
        lambda e: F.struct(
            e["dst"].alias("to"),
            (F.col("rank") * e["share"]).alias("c"),
            F.lit(None).cast("double").alias("old"),
            F.lit(None).cast("long").alias("degree"),
            F.lit(None).cast(_EDGES).alias("out"),
        ),
    )
    msgs = with_d.select("_d", F.explode(F.concat(own, sent)).alias("m"))
    summed = msgs.groupBy(F.col("m.to").alias("node")).agg(
        F.sum("m.c").alias("c"),
        F.max("m.old").alias("_old"),
        F.max("m.degree").alias("degree"),
        F.first("m.out", ignorenulls=True).alias("out"),
        F.max("_d").alias("_d"),
    )
    new_rank = F.lit((1 - damping) / n) + F.lit(damping) * (F.col("c") + F.col("_d") / F.lit(float(n)))
    return summed.select("node", new_rank.alias("rank"), "degree", "out", "_old")


def weighted_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 1000,
    rounds_per_check: int = 10,
) -> DataFrame:
    """``node, rank, degree`` for undirected weighted ``edges`` (a, b, w).

    ``r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / W(u) + D / N)`` where
    ``D`` is the rank held by nodes without edges.  Stops when the L1
    change of a round is below ``tol``.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )
    out_w = both.groupBy("src").agg(F.sum("w").alias("total_w"))
    adjacency = both.join(out_w, "src").groupBy("src").agg(
        F.collect_list(F.struct("dst", (F.col("w") / F.col("total_w")).alias("share"))).alias("out")
    )
    verts = (
        nodes.select("node")
        .distinct()
        .join(adjacency.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.coalesce("out", F.array().cast(_EDGES)).alias("out"))
        .withColumn("degree", F.size("out").cast("long"))
        .checkpoint()
    )
    n = verts.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double, degree bigint")
    ranks = verts.select("node", F.lit(1.0 / n).alias("rank"), "degree", "out")
    done = 0
    while done < max_rounds:
        step = ranks
        for i in range(min(rounds_per_check, max_rounds - done)):
            if i:
                step = step.drop("_old")
            step = _round(step, n, damping)
            done += 1
        step = step.checkpoint()
        change = step.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = step.drop("_old")
        if change < tol:
            break
    return ranks.select("node", "rank", "degree")
