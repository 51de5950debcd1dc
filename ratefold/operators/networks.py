"""Provider networks: NPIs connected through shared provider groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def provider_networks(providers: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Connected components of the NPI-group graph, labelled by their
    smallest NPI (as text), with their NPI counts.

    Min-label propagation with pointer jumping: each round every group takes
    the smallest label of its NPIs, every NPI the smallest label of its
    groups and then its label's own label, all as partial aggregates and
    joins, so a group with very many NPIs is folded map-side and never
    gathered in one task.  Rounds stop when no label changes (one count per
    round reaches the driver); each round is a reliable checkpoint, so a lost
    executor costs at most one round.
    ``max_rounds`` raises instead of returning networks that are not complete.
    NPIs listed only without a group are networks of their own."""
    edges = (providers.where(F.col("npi").isNotNull() & F.col("provider_group_id").isNotNull())
             .select("provider_group_id", "npi").distinct().checkpoint(eager=True))
    labels = (providers.where(F.col("npi").isNotNull()).select("npi").distinct()
              .withColumn("label", F.col("npi")).checkpoint(eager=True))
    rounds = 0
    while True:
        group_label = (edges.join(labels, "npi").groupBy("provider_group_id")
                       .agg(F.min("label").alias("g_label")))
        offered = (edges.join(group_label, "provider_group_id").groupBy("npi")
                   .agg(F.min("g_label").alias("offer")))
        stepped = (labels.join(offered, "npi", "left")
                   .select("npi", "label",
                           F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label")))
                           .alias("new_label")))
        # Pointer jumping: an NPI also takes its new label's own new label, so
        # long chains of groups collapse in a logarithmic number of rounds.
        hop = stepped.select(F.col("npi").alias("_via"), F.col("new_label").alias("_hop"))
        updated = (stepped.join(hop, stepped["new_label"] == hop["_via"], "left")
                   .select("npi", F.least(F.col("new_label"), F.coalesce(F.col("_hop"), F.col("new_label")))
                           .alias("next"), "label"))
        updated = updated.withColumn("_moved", F.col("next") < F.col("label")).checkpoint(eager=True)
        moved = updated.where(F.col("_moved")).count()
        labels = updated.select("npi", F.col("next").alias("label"))
        if moved == 0:
            break
        rounds += 1
        if rounds == max_rounds:
            raise RuntimeError(f"provider networks still change after {rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("network_size"))
    return (labels.join(sizes, "label")
            .select("npi", F.col("label").alias("network_id"), "network_size"))
