"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

from podium.llm.periodicity import repetition_report, without_repetition
from tests.llm.documents import ODD, table


def every_run(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and length >= max(least, 2 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def texts() -> list[tuple[int, str]]:
    rng = random.Random(4)
    out = []
    for doc_id in range(100, 400):
        words = rng.choices(["a", "A", "b", "é", "c\x1cd", "漢", "😀"][: rng.randint(1, 7)], k=rng.randint(0, 150))
        if words and rng.random() < 0.5:
            start = rng.randrange(len(words))
            period = rng.randint(1, len(words) - start)
            words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
        out.append((doc_id, rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t\x0b ", "\r\n"]).join(words)))
    return out


def test_runs_and_collapsed_texts(spark):
    rows = texts() + ODD
    found = without_repetition(table(spark, rows).repartition(3)).collect()
    assert len(found) == len(rows)
    got = sorted((str(r.doc_id), [tuple(run) for run in r.runs], r.collapsed) for r in found)
    want = []
    for doc_id, text in rows:
        words = [word.decode() for word in (text or "").encode().split()]
        runs = every_run(words) if len(words) < 500 else []
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((str(doc_id), runs, " ".join(word for i, word in enumerate(words) if i not in gone)))
    assert got == sorted(want)


def test_long_texts_of_one_word(spark):
    rows = [(1, "la " * 300_000), (2, ("la " * 50_000 + "so ") * 4)]
    found = {r.doc_id: r for r in without_repetition(table(spark, rows)).collect()}
    assert [tuple(run) for run in found[1].runs] == [(0, 300_000, 1)] and found[1].collapsed == "la"
    assert (0, 4 * 50_001, 50_001) in [tuple(run) for run in found[2].runs]


def test_report_names_the_longest_run(spark):
    first, second = " ".join(["x"] * 12), " ".join(["y", "z"] * 6)
    report = repetition_report(table(spark, [(1, f"{first} {second}"), (2, None)])).collect()
    rows = {r.doc_id: r for r in report}
    assert tuple(rows[1])[1:6] == (2, 0, 12, 1, 12000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256 and len(rows[2].runs_sha256) == 64


def test_empty_table(spark):
    assert without_repetition(table(spark, []).where("false")).collect() == []
