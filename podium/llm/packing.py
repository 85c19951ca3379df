"""Pack documents into training sequences next to documents on the same subject.

Documents are ordered by the terms that weigh most in them, as counted over the
whole corpus, and cut into shards of bounded size, so that likely neighbours
share a shard. Each shard has a BM25 inverted index over its tokens. A window starts with a seed document; the unused
documents that match it best fill the window, the last one is cut to fit, and
its rest seeds the next window. So only the last window of a shard has padding.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.storage import stored
from podium.llm.tokens import ByteTokenizer, vocabulary_file

WINDOW = 2048
END_OF_DOCUMENT = 1
#: A token of its own wherever a text names it.
SPECIAL = "<|endoftext|>"
#: Tokens in a shard, on average; none has more than twice as many, except for a single longer document.
SHARD_TOKENS = 2_000_000
#: Terms that name the subject of a document, and how many documents must have such a term.
SUBJECT_TERMS = 4
LEAST_HAVING = 20
#: Terms of the seed that are looked up: those that weigh most.
QUERY_TERMS = 16
#: Pieces after which a task hands on what it has packed, so that it never holds the ids of a shard twice.
PIECES_AT_ONCE = 256
#: The usual saturation of term counts and weight of document length.
K1, B = 1.2, 0.75

class Corpus:
    """What BM25 needs to know of all documents: their number and tokens, and how many have each term."""

    def __init__(self, documents: int, tokens: int, having: np.ndarray):
        self.tokens, self.having = tokens, having
        self.mean_length = tokens / max(documents, 1)
        self.idf = np.log1p((documents - having + 0.5) / (having + 0.5)).astype(np.float32)

    def weights(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The BM25 weight of each term that stands ``counts`` times in a document of ``lengths`` tokens."""
        return self.idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / self.mean_length))

    def subject(self, ids: np.ndarray) -> np.ndarray:
        """The terms that weigh most in a document, of those that it can share with enough others."""
        terms, counts = np.unique(ids, return_counts=True)
        shared = self.having[terms] >= LEAST_HAVING
        terms, counts = terms[shared], counts[shared]
        return terms[np.argsort(-self.weights(terms, counts, len(ids)), kind="stable")[:SUBJECT_TERMS]].astype(np.int32)


class Index:
    """BM25 weights of all terms in a few thousand documents, listed by term."""

    def __init__(self, documents: list[np.ndarray], corpus: Corpus):
        # a term has a few bytes in each list, since a shard has millions of them
        terms, counts = [], []
        for ids in documents:
            own, often = np.unique(ids, return_counts=True)
            terms.append(own)
            counts.append(often.astype(np.float32))
        sizes = np.array([len(own) for own in terms])
        terms, counts = np.concatenate(terms), np.concatenate(counts)
        lengths = np.array([len(ids) for ids in documents], np.float32)
        owner = np.repeat(np.arange(len(documents), dtype=np.int32), sizes)
        having = np.bincount(terms)
        weights = corpus.weights(terms, counts, lengths[owner])
        order = np.argsort(terms, kind="stable")
        self.documents, self.weights = owner[order], weights[order]
        self.first = np.concatenate([[0], np.cumsum(having)])
        self.terms, self.own = terms, weights
        self.of = np.concatenate([[0], np.cumsum(sizes)])

    def scores(self, document: int) -> np.ndarray:
        """How well each document matches the terms that weigh most in this one."""
        own = slice(self.of[document], self.of[document + 1])
        terms = self.terms[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(self.own[own], -QUERY_TERMS)[-QUERY_TERMS:]]
        at = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms])
        return np.bincount(self.documents[at], self.weights[at], minlength=len(self.of) - 1)


def packed(documents: list[np.ndarray], corpus: Corpus, window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill windows one after another."""
    index = Index(documents, corpus)
    unused = np.ones(len(documents), bool)
    sequence, offset, following = 0, 0, 0
    ranked: list[int] = []
    while True:
        while ranked and not unused[ranked[0]]:
            ranked.pop(0)
        if ranked:
            document = ranked.pop(0)
        else:
            while following < len(documents) and not unused[following]:
                following += 1
            if following == len(documents):
                return
            document = following
        unused[document] = False
        start, size = 0, len(documents[document])
        while start < size:
            length = min(size - start, window - offset)
            yield document, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset = sequence + 1, 0
                ranked = []
        if not ranked:  # this document, or its rest, opened the window
            scores = np.where(unused, index.scores(document), 0)
            best = np.argsort(-scores, kind="stable")[:64]
            ranked = [int(i) for i in best if scores[i] > 0]


def _unpacked(column: pa.Array, dtype: np.dtype) -> list[np.ndarray]:
    return [np.frombuffer(ids.as_buffer(), dtype) for ids in column]


def _corpus(tokenised: DataFrame, dtype: np.dtype, vocabulary: int) -> Corpus:
    """Count over all documents how many have each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in _unpacked(batch.column("ids"), dtype):
                having[np.unique(ids)] += 1
        terms = np.flatnonzero(having)
        yield pa.RecordBatch.from_pydict({"term": terms, "having": having[terms]})

    having = np.zeros(vocabulary, np.int64)
    for term, n in tokenised.select("ids").mapInArrow(count, "term long, having long").groupBy("term").sum("having").collect():
        having[term] = n
    documents, size = tokenised.agg(F.count("*"), F.sum(F.length("ids"))).first()
    return Corpus(documents, (size or 0) // dtype.itemsize, having)


def pack(documents: DataFrame, ranks_file: str | None = None, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """Tokenise all documents and pack them into sequences of ``window`` tokens.

    Returns one row per piece: doc_id, start (tokens of its document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens
    (with the closing id), sequence_id, offset and, if asked for, ids. A null
    text is an empty one, which has the closing id only; repeated rows are
    packed each on their own; other columns are ignored. ``ranks_file`` defaults
    to the byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    content = vocabulary_file(ranks_file, "byte_bpe_50k.tiktoken")
    ranks = documents.sparkSession.sparkContext.broadcast(content)
    vocabulary = ByteTokenizer(content, SPECIAL).vocabulary
    dtype = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(ranks.value, SPECIAL)
        for batch in batches:
            ids = [
                np.append(tokenizer.encode(text.as_py()), END_OF_DOCUMENT).astype(dtype).tobytes()
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tokenised = stored(texts.mapInArrow(tokenise, "doc_id long, ids binary"))
    corpus = _corpus(tokenised, dtype, vocabulary)
    # a task packs several shards of a large corpus
    tasks = min(corpus.tokens // SHARD_TOKENS + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    most = 2 * SHARD_TOKENS

    def add_subject(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subjects = [corpus.subject(ids) for ids in _unpacked(batch.column("ids"), dtype)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(subjects, pa.list_(pa.int32()))], ["doc_id", "ids", "subject"])

    def pack_shard(doc_ids: list[int | None], tokens: list[np.ndarray], first: int) -> Iterator[pa.RecordBatch]:
        filled = packed(tokens, corpus, window)
        while some := list(itertools.islice(filled, PIECES_AT_ONCE)):
            document, start, length, sequence, offset = map(np.array, zip(*some))
            pieces = [tokens[d][s : s + n].astype("<u4") for d, s, n in zip(document, start, length)]
            columns = {
                "doc_id": pa.array([doc_ids[d] for d in document], pa.int64()),
                "start": start,
                "length": length,
                "ids_crc32": np.array([zlib.crc32(piece) for piece in pieces], np.int64),
                "doc_tokens": np.array([len(tokens[d]) for d in document]),
                "sequence_id": sequence + first,
                "offset": offset,
            }
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array([piece.view("<i4") for piece in pieces])} if with_ids else {}))

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = TaskContext.get().partitionId() << 32
        doc_ids, tokens, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _unpacked(batch.column("ids"), dtype)):
                if tokens and size + len(ids) > most:
                    yield from pack_shard(doc_ids, tokens, following)
                    following += -(-size // window)
                    doc_ids, tokens, size = [], [], 0
                doc_ids.append(doc_id)
                tokens.append(ids)
                size += len(ids)
        if tokens:
            yield from pack_shard(doc_ids, tokens, following)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return (
        tokenised.mapInArrow(add_subject, "doc_id long, ids binary, subject array<int>")
        # documents on one subject that fill several shards are told apart by their id and content
        .repartitionByRange(tasks, "subject", "doc_id", F.xxhash64("ids"))
        .sortWithinPartitions("subject", "doc_id", "ids")
        .select("doc_id", "ids")
        .mapInArrow(pack_shards, schema + (", ids array<int>" if with_ids else ""))
    )
