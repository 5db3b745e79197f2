"""Placement in shards by virtual slots, on small made-up sizes."""

from __future__ import annotations

import os
from collections import defaultdict

from orderlens.llm import sharding


def test_sizes_are_nearly_equal_and_places_gapless(spark):
    rows = [(k, k * k % 977 + 1, "x") for k in range(3000)] + [(None, 5, "x"), (None, None, "x"), (7, 50, "x")]
    records = spark.createDataFrame(rows, "doc_id bigint, size bigint, shard_of string")
    placed = sharding.with_slots(records)
    found = sharding.balanced_map(sharding.slot_sizes(placed), 8)
    places, sizes = defaultdict(list), defaultdict(int)
    for row in sharding.in_shards(placed, found).collect():
        places[row.shard].append(row.place)
        sizes[row.shard] += row.size or 0
    assert sum(map(len, places.values())) == len(rows)
    assert all(sorted(found) == list(range(len(found))) for found in places.values())
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) < 100


def test_editing_a_map_moves_little():
    sizes = {slot: slot * 7919 % 1000 + 1 for slot in range(4096)}
    first = sharding.balanced_map(sizes, 8, slots=4096)
    assert sharding.balanced_map(sizes, 8, first) == first
    grown = sharding.balanced_map(sizes, 9, first)
    moved = [(old, new) for old, new in zip(first, grown) if old != new]
    # Nearly all go to the new shard; a few of the smallest even out the others.
    assert len(moved) < 4096 / 6 and sum(new != 8 for _, new in moved) < 40
    held = defaultdict(int)
    for slot, shard in enumerate(grown):
        held[shard] += sizes[slot]
    assert max(held.values()) - min(held.values()) <= 0.01 * sum(sizes.values()) / 9
    shrunk = sharding.balanced_map(sizes, 7, first)
    assert set(shrunk) == set(range(7)) and sum(new != old for old, new in zip(first, shrunk) if old < 7) < 40


def test_map_versions_stay_readable(spark, scratch_dir):
    path = os.path.join(scratch_dir, "map")
    assert sharding.load_map(spark, path) is None
    assert [sharding.save_map(spark, path, found) for found in ([0, 1, 0], [0, 1, 2])] == [1, 2]
    assert sharding.load_map(spark, path) == (2, [0, 1, 2])
    assert sharding.load_map(spark, path, 1) == (1, [0, 1, 0])


def test_empty_table(spark):
    placed = sharding.with_slots(spark.createDataFrame([], "doc_id bigint, size bigint"))
    found = sharding.balanced_map(sharding.slot_sizes(placed), 3)
    assert sharding.in_shards(placed, found).count() == 0
