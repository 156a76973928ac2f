"""Graph reports over race results: a link-analysis driver rank and team-mate families.

Both are iterative Spark jobs over a membership table (which driver sat in
which group of a race) instead of an explicit pairwise edge list: a message
is aggregated per group and handed to the group's members, so a race with a
huge field or a team with many cars never turns into all pairs of drivers.
Each iteration's small state (one row per driver) is stored (checkpoint),
which keeps the plans shallow and the lineage one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators import tables
from pitwall.operators.ranking import rank_overall
from pitwall.operators.dedupe import has_null

DAMPING = 0.85


def beat_memberships(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per (race, driver) with the smallest position, plus the next
    smaller and next larger distinct position of that race."""
    r = (results.where(~has_null(["driver_id", "position"]))
         .join(races.select("race_id"), "race_id")
         .groupBy("race_id", "driver_id").agg(F.min("position").alias("position")))
    pos = r.select("race_id", "position").distinct()
    w = Window.partitionBy("race_id").orderBy("position")
    pos = pos.select("race_id", "position", F.lag("position").over(w).alias("ahead_pos"),
                     F.lead("position").over(w).alias("behind_pos"))
    return r.join(pos, ["race_id", "position"])


def driver_beat_rank(results: DataFrame, races: DataFrame,
                     steps_per_round: int = 10, tol: float = 1e-12) -> DataFrame:
    """PageRank-style score: in each race every driver gives weight 1 to each
    driver at the next smaller position (the car that beat it directly);
    weights add over races; drivers giving no weight spread their score evenly.

    Because that even spread matches the uniform teleport, the scores are the
    normalized solution of y = (1 - d) / N + d * P0' y, where P0 leaves the
    weightless drivers out. That iteration needs no global scalar per step, so
    ``steps_per_round`` steps run as one plan, each reading the previous step
    once; the state is stored after every round and the round's L1 change
    decides convergence. Scores are divided by their sum at the end."""
    m = tables.materialize(beat_memberships(results, races))
    sizes = m.groupBy("race_id", "position").agg(F.count(F.lit(1)).alias("n_at"))
    out_w = (m.join(sizes.withColumnRenamed("position", "ahead_pos"), ["race_id", "ahead_pos"],
                    "left")
             .groupBy("driver_id").agg(F.sum(F.coalesce("n_at", F.lit(0))).alias("w")))
    nodes = tables.materialize(out_w)
    n = max(nodes.count(), 1)
    teleport = F.lit((1 - DAMPING) / n)
    y = tables.cut_lineage(nodes.select("driver_id", F.lit(1.0 / n).alias("y")))

    def step(state: DataFrame) -> DataFrame:
        share = (state.join(nodes.where(F.col("w") > 0), "driver_id")
                 .select("driver_id", (F.col("y") / F.col("w")).alias("c")))
        group_msg = (m.join(share, "driver_id").groupBy("race_id", "position")
                     .agg(F.sum("c").alias("msg")))
        inbound = (m.join(group_msg.withColumnRenamed("position", "behind_pos"),
                          ["race_id", "behind_pos"])
                   .groupBy("driver_id").agg(F.sum("msg").alias("inb")))
        return (nodes.select("driver_id").join(inbound, "driver_id", "left")
                .select("driver_id",
                        (teleport + F.lit(DAMPING) * F.coalesce("inb", F.lit(0.0))).alias("y")))

    before = float("inf")
    while True:
        nxt = y
        for _ in range(steps_per_round):
            nxt = step(nxt)
        nxt = tables.cut_lineage(nxt)
        delta = (nxt.join(y.withColumnRenamed("y", "old"), "driver_id")
                 .agg(F.sum(F.abs(F.col("y") - F.col("old")))).first()[0]) or 0.0
        y = nxt
        # The change shrinks every round until only rounding is left.
        if delta < tol or delta >= before:
            break
        before = delta
    total = y.agg(F.sum("y")).first()[0]
    return rank_overall(y.select("driver_id", (F.col("y") / F.lit(total)).alias("score")),
                        "score", "score_rank")


def teammate_components(results: DataFrame) -> DataFrame:
    """Connected families of drivers linked by sharing a team in a race.

    Min-label propagation on the bipartite graph of drivers and (race, team)
    groups: each group takes the smallest label of its drivers, each driver the
    smallest label of its groups, and every label is replaced by that of the
    driver it names, until nothing changes. The label is then the smallest driver
    id of the component, and the rounds grow with the logarithm of the longest
    chain of team-mates."""
    m = tables.materialize(
        results.where(~has_null(["race_id", "driver_id", "constructor_id"]))
        .select("race_id", "constructor_id", "driver_id").distinct())
    label = tables.cut_lineage(m.select("driver_id").distinct()
                               .withColumn("label", F.col("driver_id")))
    while True:
        group_label = (m.join(label, "driver_id").groupBy("race_id", "constructor_id")
                       .agg(F.min("label").alias("g")))
        best = (m.join(group_label, ["race_id", "constructor_id"]).groupBy("driver_id")
                .agg(F.min("g").alias("g")))
        lower = tables.cut_lineage(
            label.join(best, "driver_id", "left")
            .select("driver_id", F.col("label").alias("old"),
                    F.least("label", F.coalesce("g", F.col("label"))).alias("label")))
        named = lower.select(F.col("driver_id").alias("label"), F.col("label").alias("next"))
        new = tables.cut_lineage(lower.join(named, "label", "left").select(
            "driver_id", "old", F.least("label", "next").alias("label")))
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        label = new.drop("old")
        if changed == 0:
            break
    sizes = label.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (label.join(sizes, "label")
            .select("driver_id", F.col("label").alias("component_id"), "component_size"))
