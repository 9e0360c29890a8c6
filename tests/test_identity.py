"""Identity clusters against a union-find over the same edges."""

from __future__ import annotations

import random

from cardflow.operators import identity


def union_find(nodes, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n in nodes:
        find(("s", n))
    for s, c in edges:
        a, b = find(("s", s)), find(("c", c))
        if a != b:
            parent[a] = b
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        ssns = [v for k, v in members if k == "s"]
        cards = [v for k, v in members if k == "c"]
        for s in ssns:
            out[s] = (min(ssns), len(ssns), len(cards))
    return out


def test_clusters_match_union_find(spark):
    # Made-up customers and card uses, plus a long chain of shared cards.
    rnd = random.Random(3)
    cust = [(s, f"K{rnd.randint(1, 120)}") for s in range(1, 200)] + [(500, None), (None, "K999")]
    chain = [(1000 + i, f"CH{i}") for i in range(30)] + [(1000 + i + 1, f"CH{i}") for i in range(30)]
    tx = [(rnd.randint(1, 199), f"K{rnd.randint(1, 150)}") for _ in range(150)] + chain
    customers = spark.createDataFrame(cust, "SSN int, CREDIT_CARD_NO string")
    txdf = spark.createDataFrame(tx, "CUST_SSN int, CUST_CC_NO string")
    got = {r.SSN: (r.CLUSTER_ID, r.CLUSTER_SIZE, r.CARDS)
           for r in identity.customer_identity_clusters(customers, txdf).collect()}
    nodes = {s for s, _ in cust + tx if s is not None}
    edges = {(s, c) for s, c in cust + tx if s is not None and c is not None}
    assert got == union_find(nodes, edges)
    assert got[1030][0] == 1000 and got[1030][1] == 31
