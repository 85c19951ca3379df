"""Token alignment against the vocabularies' own libraries and a comparison of all token pairs."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from podium.llm import alignment
from podium.llm.tokens import ByteTokenizer, vocabulary_file
from tests.llm.documents import ODD, table


@pytest.fixture(scope="module")
def bytewise():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def spans(ids: list[int], spelled: list[bytes]) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i, token in zip(ids, spelled):
        out.append((at, at + len(token), i))
        at += len(token)
    return out


def plain_alignment(rows, bytewise, pieces):
    """Every token pair of each text is compared."""
    ranks = ByteTokenizer(vocabulary_file(None, "byte_bpe_50k.tiktoken")).merges
    token = {rank: spelled for spelled, rank in ranks.items()}
    found, counts = [], Counter()
    for doc_id, text in rows:
        text = text or ""
        a, b = bytewise.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            found.append((doc_id, [], [], [], []))
            continue
        a, b = spans(a, [token[i] for i in a]), spans(b, b_bytes)
        groups, start = [], 0
        for end in sorted({end for _, end, _ in a} & {end for _, end, _ in b}):
            groups.append("|".join(",".join(str(i) for s, _, i in side if start <= s < end) for side in (a, b)))
            start = end
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        counts.update(links)
        found.append((doc_id, a, b, groups, links))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [
        (doc_id, ";".join(groups), len(a), len(b), len(groups), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links))
        for doc_id, a, b, groups, links in found
    ]


@pytest.mark.parametrize("size", [1 << 23, 500])
def test_equals_plain_alignment(spark, bytewise, pieces, monkeypatch, size):
    monkeypatch.setattr(alignment, "SLICE", size)
    rng = random.Random(6)
    parts = ["the", "dog", "ing", "  ", "\n", "é", "Ünder", "漢字", "😀", "　", "'s", "n't", "3.14", "—", "\t", "\x1c", "<|endoftext|>", "<s>", "\x85", "привет", "..."] + [" "] * 12
    rows = [(i, "".join(rng.choices(parts if i % 9 else parts + ["▁"], k=rng.randint(0, 40)))) for i in range(100, 300)]
    rows += [(doc_id, text) for doc_id, text in ODD if len(text or "") < 1000] + [(400, "  two  blanks "), (401, " ")]
    found = alignment.align(table(spark, rows).repartition(3)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_alignment(rows, bytewise, pieces), key=str)


def test_long_runs_of_blanks(bytewise):
    ours = ByteTokenizer(vocabulary_file(None, "byte_bpe_50k.tiktoken"), "<|endoftext|>")
    bytewise.encode_special_tokens = False
    for text in ["a" + " " * 150_000 + "b", " \n" * 80_000, "x " + " " * 120_000 + "<|endoftext|>" + "\n" * 130_000 + "y", "\t" * 110_000 + "\x1c z"]:
        assert ours.encode(text).tolist() == bytewise.encode(text, add_special_tokens=False).ids
    bytewise.encode_special_tokens = True
    assert len(ours.encode("ab" + " " * 5_000_000 + "cd")) == 5_000_001


def test_empty_table(spark):
    assert alignment.alignment_report(table(spark, []).where("false")).collect() == []
