"""Identity clusters: SSNs linked through shared card numbers.

The graph is bipartite, SSN nodes and card nodes, with an edge for every
(SSN, card) pair seen on a customer record or a transaction. Connected
components are found by min-label propagation with pointer jumping,
expressed as joins and grouped minimums:

1. every card takes the smallest label among its SSNs;
2. every SSN takes the smallest label among its cards and its own;
3. every SSN replaces its label by its label's label (labels are SSNs),
   which halves the remaining distance each round.

Each round is a few shuffles over the distinct edges and labels, never an
expansion of pairs within a card. The labels are checkpointed to the
shared checkpoint folder every round, which cuts the lineage and lets a
lost executor recompute only the last round. The loop runs until no
label changes; that is the exact fixed point, not a round cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def identity_edges(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Distinct (SSN, CARD) pairs from customer rows and transactions."""
    a = customers.select(F.col("SSN").alias("SSN"), F.col("CREDIT_CARD_NO").alias("CARD"))
    b = tx.select(F.col("CUST_SSN").alias("SSN"), F.col("CUST_CC_NO").alias("CARD"))
    return a.unionByName(b).where(F.col("SSN").isNotNull() & F.col("CARD").isNotNull()).distinct()


def identity_nodes(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Distinct non-null SSNs seen anywhere."""
    a = customers.select(F.col("SSN").alias("SSN"))
    b = tx.select(F.col("CUST_SSN").alias("SSN"))
    return a.unionByName(b).where(F.col("SSN").isNotNull()).distinct()


def connected_labels(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Component label (smallest SSN) of every SSN and of every card."""
    edges = edges.checkpoint()
    labels = nodes.select("SSN", F.col("SSN").alias("LABEL")).checkpoint()
    while True:
        card_label = edges.join(labels, "SSN").groupBy("CARD").agg(F.min("LABEL").alias("CL"))
        via_cards = edges.join(card_label, "CARD").groupBy("SSN").agg(F.min("CL").alias("NL"))
        stepped = labels.join(via_cards, "SSN", "left").select(
            "SSN", F.least("LABEL", F.coalesce("NL", "LABEL")).alias("LABEL"))
        parent = stepped.select(F.col("SSN").alias("_p"), F.col("LABEL").alias("_pl"))
        jumped = stepped.join(parent, stepped["LABEL"] == parent["_p"], "left").select(
            "SSN", F.least("LABEL", F.coalesce("_pl", "LABEL")).alias("LABEL")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("LABEL", "_old"), "SSN") \
            .where(F.col("LABEL") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    card_label = edges.join(labels, "SSN").groupBy("CARD").agg(F.min("LABEL").alias("LABEL"))
    return labels, card_label


def customer_identity_clusters(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per SSN: its cluster (smallest SSN), SSNs and cards in it."""
    labels, card_label = connected_labels(identity_edges(customers, tx), identity_nodes(customers, tx))
    sizes = labels.groupBy("LABEL").agg(F.count(F.lit(1)).alias("CLUSTER_SIZE"))
    cards = card_label.groupBy("LABEL").agg(F.count(F.lit(1)).alias("CARDS"))
    return labels.join(sizes, "LABEL").join(cards, "LABEL", "left").select(
        F.col("SSN").cast("int").alias("SSN"),
        F.col("LABEL").cast("int").alias("CLUSTER_ID"),
        "CLUSTER_SIZE",
        F.coalesce("CARDS", F.lit(0)).cast("bigint").alias("CARDS"),
    )
