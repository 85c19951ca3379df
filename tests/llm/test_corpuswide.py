"""Operators that compare documents with each other, against brute force over small tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from podium.llm import lines, mixing, near_duplicates, packing
from tests.llm.documents import ODD, prose, table


def test_later_copies_of_repeated_runs_go(spark):
    shared = "one two\nthree four\nfive six"
    texts = [(i, "\n".join(prose(100 * i + j, 6).replace("\n", " ") for j in range(3)) + "\n" + (shared if i % 3 else "one two\nlone") + "\nend") for i in range(12)]
    texts += [(20, texts[1][1]), (21, "five six\nx"), *((i and i + 30, t) for i, t in ODD)]
    sequences = [(i, [line for line in (t or "").split("\n") if line.split()]) for i, t in sorted(texts, key=lambda x: (x[0] is not None, x[0]))]
    gone = set()
    for size in range(1, 12):
        seen = {}
        for n, (i, own) in enumerate(sequences):
            for at in range(len(own) - size + 1):
                run = tuple(own[at : at + size])
                if sum(len(line.split()) for line in run) < 5:
                    continue
                if seen.setdefault(run, (i, at)) != (i, at):
                    gone |= {(i, at + j) for j in range(size)}
    found = {r.doc_id: r for r in lines.deduplicated(table(spark, texts)).collect()}
    for i, own in sequences:
        left = [line for line in (found[i].text or "").split("\n") if line.split()]
        assert left == [line for at, line in enumerate(own) if (i, at) not in gone], i
    assert found[31].text is None and found[1].document == "own" and found[20].text == ""
    assert lines.deduplicated(table(spark, [])).count() == 0


def test_runs_are_the_longest_that_start_earlier_too(spark):
    rng = random.Random(5)
    documents = [rng.choices("abc", k=rng.randint(1, 25)) for _ in range(12)] + [["d"] * 9, ["e", "f"]]
    documents.append(list(documents[3]))
    places, start = {}, 0
    for own in documents:
        places |= {start + i: line for i, line in enumerate(own)}
        start += len(own) + 1

    def shared(a, b):
        n = 0
        while a + n in places and places[a + n] == places.get(b + n):
            n += 1
        return n

    longest = {b: max((shared(a, b) for a in places if a < b), default=0) for b in places}
    found = lines.repeated_runs(spark.createDataFrame(list(places.items()), "place long, line_id string")).collect()
    assert sorted((r.place, r.length) for r in found) == sorted((b, n) for b, n in longest.items() if n)


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicate_groups_equal_brute_force(spark, percent):
    base = prose(1, 150).split()
    texts = [*ODD, (8, prose(6, 80).upper())]
    for i in range(60):  # copies with up to four changed words, and chains of them
        words = list(base)
        for j in range(i % 5):
            words[(37 * i + 29 * j) % 150] = f"new{i}x{j}"
        texts.append((100 + i, " ".join(words)))
    texts += [(200 + i, prose(500 + i, 60)) for i in range(20)]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts if i is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = near_duplicates.near_duplicates(table(spark, texts), percent).collect()
    assert len(rows) == len(texts)
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_the_pipeline_drops_copies_of_similarity_four_fifths(spark):
    base = prose(1, 150).split()
    changed = [f"new{i}" if i in (20, 60, 100) else word for i, word in enumerate(base)]  # 131 of 161 runs are shared
    docs = table(spark, [(1, " ".join(base)), (2, " ".join(changed)), (3, prose(3, 150))])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_the_pipeline_keeps_different_texts_that_share_an_id(spark):
    a, b, c = (prose(i, 100) for i in (1, 2, 3))
    docs = table(spark, [(1, a), (1, b), (1, b), (2, b), (None, c), (None, a), (3, c), (4, None)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted([(1, a), (1, b), (3, c), (4, "")])


def test_large_groups_are_linked_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)
    base = prose(1, 200).split()
    texts = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(60)]
    assert {r.component_id for r in near_duplicates.near_duplicates(table(spark, texts)).collect()} == {0}


def test_packing_loses_no_token_and_pads_the_last_window_only(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of the vocabulary files")
    from tokenizers import Tokenizer

    texts = [*ODD, *((100 + i, prose(i, 20 + 37 * i) + " <|endoftext|>") for i in range(40))]
    rows = packing.pack(table(spark, texts), window=256).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
    for doc_id, text in texts:
        if doc_id != 6:  # stands twice
            ids = [i for r in sorted(pieces[doc_id], key=lambda r: r.start) for i in r.ids]
            assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
    sizes = []
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        sizes.append(end)
    assert sorted(sizes)[1:] == [256] * (len(sizes) - 1)
    assert packing.pack(table(spark, [])).count() == 0


def test_a_shard_takes_few_bytes_a_term():
    documents = [np.arange(i, i + 50, dtype="<u2") for i in range(9)]
    index = packing.Index(documents, packing.Corpus(9, 450, np.ones(60, np.int64)))
    assert index.documents.itemsize + index.weights.itemsize + index.terms.itemsize + index.own.itemsize <= 14


def test_documents_on_one_subject_share_a_shard(spark, monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of the vocabulary files")
    monkeypatch.setattr(packing, "SHARD_TOKENS", 1200)
    subjects = ["volcano magma crater", "violin sonata orchestra", "glacier iceberg arctic", "tractor harvest wheat"]
    texts = [(i, prose(i, 12) + f" {subjects[i % 4]}" * 8) for i in range(240)]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")  # so that each task packs one shard, which its sequence ids tell
    try:
        rows = packing.pack(table(spark, texts), window=256).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    shards = defaultdict(list)
    for doc_id, shard in {(r.doc_id, r.sequence_id >> 32) for r in rows}:
        shards[shard].append(doc_id % 4)
    assert len(shards) > 8 and sum(map(len, shards.values())) == len(texts)
    assert sum(max(map(own.count, range(4))) for own in shards.values()) > 0.6 * len(texts)
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
    filled = defaultdict(int)
    for r in rows:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) == 256


def test_mixing_meets_the_targets(spark):
    # made-up insults and junk stand for the domains
    texts = [(i, prose(i, 80) + (" zonk flurb zonk" if i % 5 == 1 else " ### ||| ###" * 9 if i % 5 == 2 else "")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 5 != 2), int(i % 5 == 1)) for i in range(150)] + [(151, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    documents = table(spark, [*texts, *((i and 1000 + i, t) for i, t in ODD)])
    targets = {"good": 0.8, "poor": 0.15, "toxic": 0.05}
    rates = mixing.mixing_rates(documents, labels, targets).collect()
    tokens = sum(np.array(r.domains) * r.n_words * r.rate for r in rates)
    assert np.abs(tokens / tokens.sum() - list(targets.values())).max() < 0.01 and min(r.rate for r in rates) >= 0
    expected = {i: 2 if i % 5 == 1 else 1 if i % 5 == 2 else 0 for i in range(150, 300)}
    right = sum(int(np.argmax(r.domains)) == expected[r.doc_id] for r in rates if r.doc_id in expected)
    assert right >= 0.95 * len(expected)
    once = mixing.mixed(documents, mixing.mixing_rates(documents, labels, targets, most=1.0))
    assert once.columns == documents.columns and 150 < once.count() <= documents.count()
    assert mixing.mixing_rates(documents, labels.limit(0)).count() == documents.count()
    assert mixing.mixing_rates(table(spark, []), labels).count() == 0
