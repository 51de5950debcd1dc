import random

from ratefold.operators.networks import provider_networks


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, n in pairs:
        parent.setdefault(("n", n), ("n", n))
        if g is not None:
            a, b = find(("g", g)), find(("n", n))
            if a != b:
                parent[a] = b
    comps = {}
    for key in list(parent):
        if key[0] == "n":
            comps.setdefault(find(key), []).append(key[1])
    return {n: (min(ns), len(set(ns))) for ns in comps.values() for n in ns}


def test_networks_match_union_find(spark):
    rnd = random.Random(5)
    # A chain long enough to need several rounds, plus random memberships.
    data = [(f"g{i}", f"{i:03d}") for i in range(40)] + [(f"g{i + 1}", f"{i:03d}") for i in range(39)]
    data += [(rnd.choice(["h1", "h2", "h3", None]), f"{rnd.randint(100, 140)}") for _ in range(60)]
    # A chain numbered against its order, so labels must travel its whole length.
    data += [(f"k{i}", f"9{99 - i:02d}") for i in range(30)] + [(f"k{i + 1}", f"9{99 - i:02d}") for i in range(29)]
    df = spark.createDataFrame([(n, g, "ein", "t") for g, n in data],
                               "npi string, provider_group_id string, tin_type string, tin_value string")
    got = {r["npi"]: (r["network_id"], r["network_size"]) for r in provider_networks(df).collect()}
    assert got == _union_find(data)
