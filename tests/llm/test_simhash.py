"""SimHash fingerprints and their groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from podium.llm.simhash import fingerprint, links, simhash_groups
from tests.llm.documents import ODD, prose, table


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints: list[int]) -> set[frozenset[int]]:
    left, found = set(prints), set()
    while left:
        queue = [left.pop()]
        group = set(queue)
        while queue:
            one = queue.pop()
            near = {other for other in left if (one ^ other).bit_count() <= 3}
            left, group, queue = left - near, group | near, queue + list(near)
        found.add(frozenset(group))
    return found


@pytest.mark.parametrize("block", [1 << 16, 16])
def test_links_connect_what_all_pairs_connect(spark, block):
    rng = random.Random(8)
    prints = {0, (1 << 64) - 1}
    for _ in range(25):
        one = base = rng.getrandbits(64)
        for _ in range(rng.choice([0, 1, 4, 120])):
            one = one if rng.random() < 0.7 else base
            for _ in range(rng.randint(1, 5)):
                one ^= 1 << rng.randrange(64)
            prints.add(one)
    rows = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    linked = [(r.a % (1 << 64), r.b % (1 << 64)) for r in links(spark.createDataFrame(rows, "print long"), block).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in linked)
    parent = {p: p for p in prints}

    def root(p: int) -> int:
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in linked:
        parent[root(a)] = root(b)
    joined: dict[int, set[int]] = {}
    for p in prints:
        joined.setdefault(root(p), set()).add(p)
    assert {frozenset(group) for group in joined.values()} == groups(list(prints))


def test_documents(spark):
    rng = random.Random(2)
    rows = list(ODD)
    for doc_id in range(100, 160):
        words = prose(doc_id % 20, 300).split(" ")
        for _ in range(rng.choice([0, 1, 3])):
            words[rng.randrange(len(words))] = "other"
        rows.append((doc_id, " ".join(words).upper() if doc_id % 3 else " ".join(words)))
    found = simhash_groups(table(spark, rows).repartition(4)).collect()
    prints = {(doc_id, plain_fingerprint(text)) for doc_id, text in rows}
    least = {p: min((i for i, other in prints if other in group and i is not None), default=None) for group in groups([p for _, p in prints]) for p in group}
    want = sorted(((i, f"{plain_fingerprint(text):016x}", least[plain_fingerprint(text)]) for i, text in rows), key=str)
    assert sorted(map(tuple, found), key=str) == want
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_empty_table(spark):
    assert simhash_groups(table(spark, []).where("false")).collect() == []
