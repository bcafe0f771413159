"""Source targets and shard mixtures against direct calculations."""

import random
from collections import Counter

from cabstar.llm.mixing import mix_copies
from cabstar.llm.sharding import interleave
from cabstar.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, source string, shard string"


def filled(sizes, most=3):
    """Targets found by pouring: sources at their limit drop out, the rest share what is left."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    targets, left, running = {}, sum(sizes.values()), set(names)
    while running:
        level = left / sum(weights[name] for name in running)
        full = {name for name in running if most * sizes[name] < level * weights[name]}
        if not full:
            return targets | {name: level * weights[name] for name in running}
        targets |= {name: most * sizes[name] for name in full}
        left -= sum(most * sizes[name] for name in full)
        running -= full
    return targets


def test_mix_meets_targets_poured_by_hand(spark):
    rng = random.Random(6)
    # Made-up documents of very different sources, one of them without a name.
    rows = [(i, "w " * rng.randrange(60), source, "x") for i, source in enumerate(
        rng.choices(["a", "b", "c", "d", "é", None], weights=[300, 2, 40, 5, 90, 10], k=1500))]
    found = mix_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes, taken = Counter(), Counter()
    for row in found:
        sizes[row.source] += row["size"]
        taken[row.source] += row["size"] * row.copies
        assert 0 <= row.copies <= 3
    targets = filled(sizes)
    assert len(found) == 1500 and sizes["a"] == sum(text.count("w") for _, text, source, _ in rows if source == "a")
    for row in found:
        assert abs(row.target - targets[row.source]) < 1e-6 * targets[row.source]
    assert all(abs(taken[name] - target) <= 0.05 * target + 120 for name, target in targets.items())


def test_every_shard_has_the_same_mixture(spark):
    rng = random.Random(7)
    rows = [(i, str(i), source, "x") for i, source in enumerate(rng.choices(["a", "b", None], weights=[70, 20, 10], k=1003))]
    placed = interleave(spark.createDataFrame(rows, SCHEMA), shards=8).collect()
    shards, mixture, total = Counter(r.shard for r in placed), Counter((r.shard, r.source) for r in placed), Counter(r[2] for r in rows)
    assert len(shards) == 8 and max(shards.values()) - min(shards.values()) <= 1
    assert all(abs(mixture[shard, source] - n / 8) <= 2 for shard in shards for source, n in total.items())
    assert sorted((r.shard, r.slot) for r in placed) == [(s, i) for s in range(8) for i in range(shards[s])]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert mix_copies(nothing).isEmpty() and interleave(nothing, shards=3).isEmpty()
    rules = spark.createDataFrame([("net/", "block")], "rule string, verdict string")
    assert judge_urls(nothing, rules, id_col="doc_id", url_col="text").isEmpty()
