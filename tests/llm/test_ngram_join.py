"""Near-duplicate groups against every pair of sets, on words made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tripflow.llm import ngram_join
from tripflow.llm.ngram_join import ShingleOrder, can_link, key_rows, meetings, near_duplicate_groups, parity_sketch, shared_keys


def _linked(a, b, percent):
    return 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_share_keys_and_pass_the_sketch(percent):
    rng = np.random.default_rng(percent)
    universe = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    common = np.sort(universe[:60])
    order = ShingleOrder(common, rng.integers(1, 5, len(common)))
    linked = 0
    for _ in range(4000):
        size = int(rng.integers(1, 40))
        a = np.unique(rng.choice(universe, size, replace=False))
        b = np.unique(np.append(a[rng.random(size) > 0.1], rng.choice(universe, int(rng.integers(0, 3)))))
        if not len(b) or not _linked(a, b, percent) or np.array_equal(a, b):
            continue
        linked += 1
        assert len(np.intersect1d(order.prefix(a, percent), order.prefix(b, percent))) >= shared_keys(percent)
        assert can_link(parity_sketch(a), len(a), parity_sketch(b), len(b), percent)
    assert linked > 300


def test_small_sets_need_fewer_keys():
    assert [shared_keys(p) for p in (1, 50, 60, 80, 90, 100)] == [1, 1, 2, 3, 3, 3]


def test_sketches_part_unlike_sets_of_any_size():
    rng = np.random.default_rng(1)
    for size in (20, 500, 3000):
        a, b = (np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (size, size * 11 // 10))
        assert not can_link(parity_sketch(a), len(a), parity_sketch(b), len(b), 80)


@pytest.mark.parametrize("batch", [1, 7, 1000])
def test_meetings_join_all_that_share_a_key(monkeypatch, batch):
    monkeypatch.setattr(ngram_join, "MET_IN_PAIRS", 4)
    groups = {10: [1, 2], 20: [3, 4, 5, 6], 30: [7, 8, 9, 10, 11, 12], 40: [13]}
    sets = {d: np.array([k], np.uint64) for k, docs in groups.items() for d in docs}
    rows = sorted(zip(*(x.tolist() for x in key_rows(list(sets.values()), np.array(list(sets)))), strict=True))
    keys, docs, many = zip(*[(k - (1 << 64) if k >= 1 << 63 else k, d, m) for k, d, m in rows], strict=True)
    place = np.lexsort((docs, keys))
    table = pa.RecordBatch.from_pydict({"key": np.array(keys)[place], "doc": np.array(docs)[place], "many": np.array(many)[place]})
    found = [r for part in meetings(table.slice(i, batch) for i in range(0, len(table), batch)) for r in part.to_pylist()]
    pairs = {(r["a"], r["b"]) for r in found if not r["many"]}
    assert {(1, 2), *((a, b) for a in range(3, 7) for b in range(a + 1, 7))} <= pairs
    crowd = {7}
    for _ in range(6):
        crowd |= {x for r in found if {r["a"], r["b"]} & crowd for x in (r["a"], r["b"])}
    assert crowd == set(range(7, 13))


def test_the_most_frequent_shingles_are_common(spark):
    rows = [([-5, 7, 9], [4, 2, 1]), ([7, 8, -5], [3, 1, 1]), ([6], [20_000])]
    found = spark.createDataFrame(rows, "common array<long>, counts array<long>")
    for most, kept in ((0, {}), (1, {6: 20_000}), (3, {6: 20_000, -5: 5, 7: 5}), (4, {6: 20_000, -5: 5, 7: 5}), (5, {6: 20_000, -5: 5, 7: 5, 8: 1, 9: 1})):
        order = ngram_join._shingle_order(found, most)
        assert dict(zip(order.common.view(np.int64).tolist(), order.counts.tolist(), strict=True)) == kept
        assert (np.sort(order.common) == order.common).all()
    assert len(ngram_join._shingle_order(found.limit(0)).common) == 0


def test_frequent_shingles_beyond_the_list_are_no_first_shingles(spark):
    shingles = np.arange(1, 41, dtype=np.uint64)
    rows = [([50], [9]), (list(range(1, 31)), [3] * 30)]
    order = ngram_join._shingle_order(spark.createDataFrame(rows, "common array<long>, counts array<long>"), 1)
    assert order.common.tolist() == [50]
    assert order.seen(np.array([1, 30, 31, 50], np.uint64)).tolist() == [3, 3, 0, 9]
    assert order.prefix(shingles, 90).tolist() == [31, 32, 33, 34, 35, 36, 37]


def test_crowded_keys_of_unlike_texts_are_replaced(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BUFFERED_SHINGLES", 0)  # no task sees two texts together
    shared = [f"s{i}" for i in range(12)]
    texts = [(i, " ".join([*shared, *(f"w{i}-{k}" for k in range(60))])) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(200)
    none = np.zeros(0, np.uint64)
    keys = ngram_join._first_shingles(table, ShingleOrder(none, none.astype(np.int64)), 1, 90)
    assert keys.groupBy("key").count().where("count > 1").isEmpty()
    assert keys.select("doc").distinct().count() == 200


def _groups_by_all_pairs(texts, width, percent):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, group = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize(("width", "percent", "block"), [(5, 80, 400_000), (3, 90, 400_000), (5, 80, 25)])
def test_groups_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    rng = np.random.default_rng(width)
    texts = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "one")]
    passage = " ".join(f"p{i}" for i in range(12))
    for family in range(40):
        words = [f"w{family}-{i}" for i in range(int(rng.integers(width, 16)))]
        if family % 4 == 0:
            words += passage.split()  # many texts share it
        for _ in range(int(rng.integers(1, 6))):
            changed = list(words)
            if rng.random() < 0.7:
                changed[-1] = f"x{rng.integers(3)}"
            if rng.random() < 0.3:
                changed.append("more")
            texts.append((len(texts), " ".join(changed)))
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], "doc_id long, text string, mark int, common int").repartition(3)
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(table, width, percent).collect()}
    assert got == _groups_by_all_pairs(texts, width, percent)
    assert near_duplicate_groups(table.limit(0), width, percent).count() == 0
    twice = near_duplicate_groups(table.union(table), width, percent)
    assert {r.doc_id: r.component_id for r in twice.collect()} == got and twice.count() == 2 * len(texts)


def test_chains_across_blocks_are_joined(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 200)
    words = [f"w{i}" for i in range(400)]
    chain = [(i, " ".join(words[2 * i : 2 * i + 40])) for i in range(60)]  # each is linked with the next few only
    copies = [(100 + i, " ".join([*words[:50], f"x{i}", *words[51:90]])) for i in range(40)]
    table = spark.createDataFrame(chain + copies, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(table, 3, 80).collect()}
    assert got == _groups_by_all_pairs(chain + copies, 3, 80)
