"""Align the tokens of two vocabularies over the same texts, and count which of them meet.

Texts are cut before single blanks between words. No token of either vocabulary
crosses such a cut, so each distinct chunk is encoded and aligned once for many
documents. Within chunks, the tokens of both sides are sorted by where they
start; a group ends where the next start reaches the farthest end so far.

Documents are kept in slices of a few megabytes. How often two tokens meet is
counted per slice, added up over the corpus and handed back to each slice, so
that what is shuffled grows with the distinct pairs of a slice, not with its tokens.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm import wordarrays as wa
from podium.llm.storage import stored, written
from podium.llm.tokens import ByteTokenizer, vocabulary_file

#: Bytes of text in a slice, unless one text is longer.
SLICE = 1 << 21
#: Bytes of chunks that are encoded together.
TOGETHER = 1 << 13


class Vocabularies:
    """Both vocabularies and the number of bytes of their tokens.

    Tasks are sent the numbers, and only those that encode texts read the vocabularies.
    """

    def __init__(self, files: Broadcast):
        self.files = files

    @cached_property
    def bytewise(self) -> ByteTokenizer:
        gc.collect()  # a worker may still hold the vocabularies of its last task
        return ByteTokenizer(self.files.value[0])

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.files.value[1])

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        names = ((i, self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size()))
        return [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in names]

    @cached_property
    def cuts_allowed(self) -> bool:
        """Whether no piece has a blank behind another character."""
        return not any(b" " in piece.lstrip(b" ") for piece in self.piece_bytes)

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        own = np.zeros(len(self.bytewise.merges), np.int64)
        own[list(self.bytewise.merges.values())] = list(map(len, self.bytewise.merges))
        return own, np.array(list(map(len, self.piece_bytes)))

    def spelled(self, ids: list[int]) -> bytes:
        return b"".join(map(self.piece_bytes.__getitem__, ids))

    def encode(self, data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all chunks in both vocabularies, each with their numbers by chunk, and whether pieces spell the chunk.

        Neighbours that could be cut apart in a text are encoded together.
        """
        ends = np.append(starts[1:], len(data))
        apart = ~np.isin(starts, chunk_starts(np.frombuffer(data, np.uint8), starts[:1])) | (np.diff(starts // TOGETHER, prepend=-1) > 0)
        first = np.flatnonzero(apart) if self.cuts_allowed else np.arange(len(starts))
        parts = [data[start:end] for start, end in zip(starts[first], np.append(starts[first[1:]], len(data)))]
        texts = [part.decode() for part in parts]
        ours = np.concatenate([np.zeros(0, np.int64), *map(self.bytewise.encode, texts)]).astype(np.int32)
        our_sizes = np.diff(np.searchsorted(np.cumsum(self.sizes[0][ours]), ends, "right"), prepend=0)

        theirs, their_sizes, good = [], np.zeros(len(starts), np.int64), np.ones(len(starts), bool)
        # the model adds the blank that every chunk starts with
        for part, ids, start, end in zip(parts, self.pieces.encode([text[1:] for text in texts], num_threads=1), first, [*first[1:], len(starts)]):
            if self.spelled(ids) == part:
                reached = starts[start] + np.cumsum(self.sizes[1][ids])
                their_sizes[start:end] = np.diff(np.searchsorted(reached, ends[start:end], "right"), prepend=0)
                theirs += ids
                continue
            for i in range(start, end):
                chunk = data[starts[i] : ends[i]]
                ids = self.pieces.encode(chunk.decode()[1:])
                good[i] = self.spelled(ids) == chunk
                their_sizes[i] = len(ids)
                theirs += ids
        return ours, our_sizes, np.array(theirs, np.int32), their_sizes, good


def chunk_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where texts start, and blanks between two characters that are surely no white space."""
    plain, wide = (data > 32) & (data < 127), data >= 128
    # white space beyond ASCII starts with one of these bytes
    opens = (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    cut = data == 32
    cut[:1] = cut[-1:] = False
    cut[1:] &= plain[:-1] | wide[:-1]
    for back in (2, 3):
        cut[back:] &= ~(wide[back - 1 : -1] & opens[:-back]) if back == 2 else ~(wide[2:-1] & opens[:-3])
    cut[:-1] &= plain[1:] | (wide[1:] & ~opens[1:])
    cut[texts] = True
    return np.flatnonzero(cut)


class Aligned:
    """The tokens of chunks that both vocabularies spell: groups, and links between tokens that overlap."""

    def __init__(self, ours: np.ndarray, our_sizes: np.ndarray, theirs: np.ndarray, their_sizes: np.ndarray, vocabularies: Vocabularies):
        self.ours, self.theirs = ours, theirs
        lengths = np.concatenate([vocabularies.sizes[0][ours], vocabularies.sizes[1][theirs]])
        ends = np.concatenate([np.cumsum(lengths[: len(ours)]), np.cumsum(lengths[len(ours) :])]).astype(np.int64)
        starts = ends - lengths
        self.chunk = np.concatenate([np.repeat(np.arange(len(sizes)), sizes) for sizes in (our_sizes, their_sizes)])
        side = np.repeat([0, 1], [len(ours), len(theirs)])
        order = np.lexsort((side, starts))
        farthest = np.maximum.accumulate(ends[order])
        opens = np.ones(len(order), bool)
        opens[1:] = starts[order][1:] >= farthest[:-1]
        group = np.cumsum(opens)
        # within a group, all tokens of one side and then those of the other
        self.order = order[np.lexsort((side[order], group))]
        self.group, self.side = group, side
        self.groups = np.bincount(self.chunk[order[opens]], minlength=len(our_sizes))

        first = np.searchsorted(ends[len(ours) :], starts[: len(ours)], "right")
        met = np.searchsorted(starts[len(ours) :], ends[: len(ours)], "left") - first
        a = np.repeat(np.arange(len(ours)), met)
        b = np.arange(len(a)) + np.repeat(first - np.cumsum(met) + met, met)
        self.link_chunk = self.chunk[a]
        self.pairs = ours[a].astype(np.int64) << 32 | theirs[b]

    def texts(self) -> list[str]:
        """The groups of each chunk: ids of one side, a bar, ids of the other, and semicolons between groups."""
        ids = np.concatenate([self.ours, self.theirs])[self.order]
        chunk, side = self.chunk[self.order], self.side[self.order]
        before = np.full(len(ids), ",")
        before[1:][side[1:] > side[:-1]] = "|"
        before[1:][self.group[1:] > self.group[:-1]] = ";"
        before[1:][chunk[1:] > chunk[:-1]] = "\n"
        before[:1] = ""
        return "".join(chain.from_iterable(zip(before.tolist(), map(str, ids.tolist())))).split("\n")


_SLICE = pa.schema(
    [("doc_ids", pa.list_(pa.int64()))]
    + [(name, pa.list_(pa.int32())) for name in ("n_chunks", "chunks", "ours", "our_sizes", "theirs", "their_sizes")]
)


def _packed(columns: list) -> bytes:
    """The lists of one slice as compressed bytes, which are a third as large as Spark's arrays."""
    row = pa.RecordBatch.from_arrays([pa.array([column], field.type) for column, field in zip(columns, _SLICE)], schema=_SLICE)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _SLICE, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(row)
    return sink.getvalue().to_pybytes()


def _unpacked(content: pa.BinaryScalar) -> dict[str, np.ndarray]:
    """The lists of a slice; the ids of documents, which may be null, stay an Arrow array."""
    row = pa.ipc.open_stream(content.as_buffer()).read_next_batch()
    lists = {name: row.column(name).values for name in row.schema.names}
    return {name: values if name == "doc_ids" else values.to_numpy() for name, values in lists.items()}


def _encoded(batches: Iterator[pa.RecordBatch], known: Vocabularies) -> Iterator[pa.RecordBatch]:
    """One row per slice: the documents as numbers of chunks, and the chunks' ids."""
    number = TaskContext.get().partitionId() << 32
    for batch in wa.slices(batches, "text", SLICE):
        data, offsets = wa.text_bytes(pc.binary_join_element_wise(" ", pc.fill_null(batch.column("text"), ""), ""))
        starts = chunk_starts(data, offsets[:-1]) if known.cuts_allowed else offsets[:-1]
        ends = np.append(starts, len(data)).astype(np.int64)
        listed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
        coded = listed.dictionary_encode()
        lengths = pc.binary_length(coded.dictionary).to_numpy()
        ours, our_sizes, theirs, their_sizes, spelled = known.encode(b"".join(coded.dictionary.to_pylist()), np.cumsum(lengths) - lengths)
        chunks = coded.indices.to_numpy()
        first = np.searchsorted(starts, offsets)
        whole = np.logical_and.reduceat(spelled[chunks], first[:-1])
        # only chunks that both vocabularies spell are kept, and numbered anew
        renumbered = (np.cumsum(spelled) - 1)[chunks[np.repeat(whole, np.diff(first))]]
        columns = [
            np.where(whole, np.diff(first), 0), renumbered,
            ours[np.repeat(spelled, our_sizes)], our_sizes[spelled], theirs[np.repeat(spelled, their_sizes)], their_sizes[spelled],
        ]
        content = _packed([batch.column("doc_id").to_pylist(), *(column.astype(np.int32) for column in columns)])
        yield pa.RecordBatch.from_pydict({"slice": [number], "content": [content]})
        number += 1


def _aligned(row: dict[str, np.ndarray], known: Vocabularies) -> Aligned:
    return Aligned(row["ours"], row["our_sizes"], row["theirs"], row["their_sizes"], known)


def _pairs(batches: Iterator[pa.RecordBatch], known: Vocabularies) -> Iterator[pa.RecordBatch]:
    """How often each pair of tokens is linked in each slice."""
    for batch in batches:
        for number, content in zip(batch.column("slice").to_pylist(), batch.column("content")):
            row = _unpacked(content)
            aligned = _aligned(row, known)
            used = np.bincount(row["chunks"], minlength=len(row["our_sizes"]))
            pairs, place = np.unique(aligned.pairs, return_inverse=True)
            counts = np.zeros(len(pairs), np.int64)
            np.add.at(counts, place, used[aligned.link_chunk])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), number)), pa.array(pairs), pa.array(counts)], ["slice", "pair", "n"])


_REPORT = "doc_id long, groups string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"


def _reported(slices: pa.Table, counts: pa.Table, known: Vocabularies) -> pa.Table:
    """The documents of one slice, given the corpus-wide counts of its pairs."""
    row = _unpacked(slices.column("content")[0])
    aligned = _aligned(row, known)
    n_chunks = len(row["our_sizes"])
    order = np.argsort(counts.column("pair").to_numpy())
    place = order[np.searchsorted(counts.column("pair").to_numpy()[order], aligned.pairs)] if len(order) else order
    total, best = (np.zeros(n_chunks, np.int64) for _ in range(2))
    np.add.at(total, aligned.link_chunk, counts.column("total").to_numpy()[place])
    np.add.at(best, aligned.link_chunk, counts.column("best").to_numpy()[place].astype(np.int64))
    first = np.concatenate([[0], np.cumsum(row["n_chunks"])])

    def summed(per_chunk: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(per_chunk[row["chunks"]], dtype=np.int64)])[first])

    texts, chunks = aligned.texts(), row["chunks"].tolist()
    columns = {
        "doc_id": row["doc_ids"],
        "groups": pa.array([";".join(map(texts.__getitem__, chunks[start:end])) for start, end in zip(first, first[1:])], pa.string()),
        "n_a": summed(row["our_sizes"]),
        "n_b": summed(row["their_sizes"]),
        "n_groups": summed(aligned.groups),
        "n_links": summed(np.bincount(aligned.link_chunk, minlength=n_chunks)),
        "n_best": summed(best),
        "count_sum": summed(total),
    }
    return pa.table(columns)


def align(documents: DataFrame, ranks_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Encode every text, behind one more blank, in a byte-level and a piece vocabulary, and align the tokens.

    Returns one row per input row: doc_id; groups, the smallest stretches that
    both sides end together, as text ("a1,a2|b1;a3|b2": ids of the first and of
    the second vocabulary); n_a, n_b, n_groups; n_links, the pairs of tokens
    that overlap; count_sum, the corpus-wide counts of those pairs added up; and
    n_best, the links whose count is the highest that their second token has.

    Special tokens in texts are plain text. Texts that are null or empty, or
    that the pieces don't spell exactly, have no tokens: '' and zeros. Repeated
    rows count each on their own; other columns are ignored. The files default
    to byte_bpe_50k.tiktoken and piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names.
    """
    spark = documents.sparkSession
    files = vocabulary_file(ranks_file, "byte_bpe_50k.tiktoken"), vocabulary_file(model_file, "piece_bpe_32k.model")
    shared = spark.sparkContext.broadcast(files)
    known = Vocabularies(shared)
    known.sizes = Vocabularies(shared).sizes

    # Parquet would gather a hundred of these rows, of a megabyte each, in one page
    slices = stored(documents.select("doc_id", "text").mapInArrow(partial(_encoded, known=known), "slice long, content binary"))
    pairs = written(slices.mapInArrow(partial(_pairs, known=known), "slice long, pair long, n long"))
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("piece", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    # one row per piece of the vocabulary at most
    most = totals.groupBy("piece").agg(F.max("total").alias("most"))
    counts = totals.join(F.broadcast(most), "piece").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    counted = pairs.select("slice", "pair").join(counts, "pair")

    def report(left: pa.Table, right: pa.Table) -> pa.Table:
        return _reported(left, right, known)

    return slices.groupBy("slice").cogroup(counted.groupBy("slice")).applyInArrow(report, _REPORT)


def alignment_report(documents: DataFrame) -> DataFrame:
    """What ``align`` counts for every document, with a checksum of its groups ('' without tokens)."""
    return align(documents).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )
