"""Customer codes that are one business, linked through shared tax ids or phones.

Links are never expanded to all pairs of codes sharing an identifier. Each
identifier becomes a hub that every code carrying it points at, and
connected components are found by min-label propagation over those hubs
with pointer jumping: every round a code takes the smallest label seen
through any of its hubs, then the label of its label. Rounds are joins and
grouped minimums, so a hub shared by a third of all codes is aggregated
map-side. Each round's labels are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def identity_edges(raw_master: DataFrame) -> DataFrame:
    """Distinct (codigo_cliente, hub) pairs, one hub per tax id or phone."""
    rows = raw_master.where(F.col("codigo_cliente").isNotNull())
    cuit = rows.where(F.col("cuit").isNotNull()).select(
        "codigo_cliente", F.concat(F.lit("cuit:"), F.col("cuit").cast("string")).alias("hub"))
    phone = rows.where(F.col("telefono").isNotNull()).select(
        "codigo_cliente", F.concat(F.lit("tel:"), F.col("telefono")).alias("hub"))
    return cuit.unionByName(phone).distinct()


def connected_codes(codes: DataFrame, edges: DataFrame) -> DataFrame:
    """codigo_cliente and label, the smallest code of its connected component.

    Rounds go on until no label changes, however long the chains. A code that
    sees a smaller label also lowers the label of the code its own label names,
    so whole groups move at once and the rounds grow with the logarithm of the
    longest chain.
    """
    labels = codes.select("codigo_cliente", F.col("codigo_cliente").alias("label")).checkpoint()
    while True:
        hub_min = (
            edges.join(labels, "codigo_cliente")
            .groupBy("hub").agg(F.min("label").alias("hub_label"))
        )
        via_hubs = (
            edges.join(hub_min, "hub")
            .groupBy("codigo_cliente").agg(F.min("hub_label").alias("via"))
        )
        seen = labels.join(via_hubs, "codigo_cliente", "left")
        hooks = seen.where("via < label").groupBy(F.col("label").alias("_h")).agg(F.min("via").alias("hook"))
        step = seen.join(hooks, F.col("codigo_cliente") == F.col("_h"), "left").select(
            "codigo_cliente", F.least("label", "via", "hook").alias("label")
        )
        parent = step.select(F.col("codigo_cliente").alias("_p"), F.col("label").alias("_pl"))
        jumped = step.join(parent, F.col("label") == F.col("_p"), "left").select(
            "codigo_cliente", F.least("label", F.coalesce("_pl", "label")).alias("label")
        ).checkpoint()
        changed = (
            jumped.alias("n").join(labels.alias("o"), "codigo_cliente")
            .where(F.col("n.label") != F.col("o.label")).limit(1).count()
        )
        labels = jumped
        if changed == 0:
            return labels


def customer_identity_clusters(raw_master: DataFrame) -> DataFrame:
    """Per customer code: cluster_id (smallest linked code) and cluster_size."""
    # Stored, so that the master is read once and not in every round.
    links = raw_master.select("codigo_cliente", "cuit", "telefono").distinct().checkpoint()
    codes = links.where(F.col("codigo_cliente").isNotNull()).select("codigo_cliente").distinct()
    labels = connected_codes(codes, identity_edges(links).checkpoint())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "codigo_cliente", F.col("label").alias("cluster_id"), "cluster_size"
    )
