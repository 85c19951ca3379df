"""Language identification that labels the spans of mixed-language texts.

Each word is scored in every language by its letter trigrams. The script of a
word narrows the languages to those that were seen in that script, and the best
sequence of languages over all words of a text, with a penalty for each change,
gives its spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.llm import wordarrays as wa

#: Letter trigrams are counted in so many hashed cells.
CELLS = 1 << 16
#: A change of language costs as much as so many nats of a word's score.
SWITCH_PENALTY = 12.0
#: A language is a candidate in a script that holds this share of its training words.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"

#: First code points of the script ranges told apart; ranges without a name of their own share the next lower one.
SCRIPTS = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "devanagari"),
    (0x0980, "other indic"),
    (0x0E00, "thai"),
    (0x0E80, "other asian"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "symbols"),
    (0x3040, "kana"),
    (0x3100, "han"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0x1F000, "symbols"),
    (0x20000, "han"),
)
_SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_OF = np.array([_SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

#: Letters: ASCII letters and non-ASCII characters.
LETTERS = wa.separators((0, 64), (91, 96), (123, 127))
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


class Model(NamedTuple):
    languages: list[str]
    #: Log probability of each trigram cell, by language.
    cells: np.ndarray
    #: Whether a language is a candidate, by script and language.
    scripts: np.ndarray


def _trigrams(found: wa.Words) -> tuple[np.ndarray, np.ndarray]:
    """The cell of the trigram that ends at each byte, and whether the byte is in a word.

    The word's start counts as a letter of its own.
    """
    sizes = found.ends - found.starts
    inside = np.zeros(len(found.data) + 1, np.int8)
    np.add.at(inside, found.starts, 1)
    np.add.at(inside, found.ends, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    one = _FOLD[found.data]
    two = np.zeros_like(one)
    two[1:] = one[:-1]
    three = np.zeros_like(one)
    three[2:] = one[:-2]
    two[found.starts] = 0
    three[found.starts] = 0
    three[found.starts[sizes > 1] + 1] = 0
    return ((one + (two << 8) + (three << 16)) * np.uint32(2654435769) >> 16).astype(np.int32), inside


def _scripts(found: wa.Words) -> np.ndarray:
    """The script of each word, which is that of its first character."""
    data = np.concatenate([found.data, np.zeros(3, np.uint8)])
    a, b, c, d = (data[found.starts + i].astype(np.int64) for i in range(4))
    two, three = (a & 0x1F) << 6 | b & 0x3F, (a & 0x0F) << 12 | (b & 0x3F) << 6 | c & 0x3F
    four = (a & 0x07) << 18 | (b & 0x3F) << 12 | (c & 0x3F) << 6 | d & 0x3F
    point = np.select([a < 0x80, a < 0xE0, a < 0xF0], [a, two, three], four)
    return _SCRIPT_OF[np.searchsorted(_SCRIPT_STARTS, point, "right") - 1]


def train(labelled: DataFrame) -> Model:
    """Count trigrams and scripts by language over all rows with a text and a lang.

    What reaches the driver is one number per language and cell.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: dict[str, np.ndarray] = {}
        for batch in wa.slices(batches, "text"):
            found = wa.words(batch.column("text"), LETTERS)
            grams, inside = _trigrams(found)
            scripts = _scripts(found)
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            of_byte = np.repeat(np.arange(len(langs)), np.diff(found.offsets))
            of_word = np.repeat(np.arange(len(langs)), found.counts)
            for lang in set(langs):
                rows = langs == lang
                total = cells.setdefault(lang, np.zeros(CELLS + len(_SCRIPT_NAMES), np.int64))
                total[:CELLS] += np.bincount(grams[inside & rows[of_byte]], minlength=CELLS)
                total[CELLS:] += np.bincount(scripts[rows[of_word]], minlength=len(_SCRIPT_NAMES))
        for lang, total in cells.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "cell", "n"])

    counts = (
        labelled.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInArrow(counted, "lang string, cell long, n long")
        .groupBy("lang", "cell")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), CELLS + len(_SCRIPT_NAMES)))
    table[np.searchsorted(languages, counts["lang"].astype(str)), counts["cell"].astype(int)] = counts["n"]
    cells, scripts = table[:, :CELLS] + 0.1, table[:, CELLS:]
    return Model(
        languages,
        np.log(cells / cells.sum(axis=1, keepdims=True)),
        (scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)).T,
    )


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, given word scores and where each text's words start.

    All texts take their next word in one step, the longest texts first, so that
    a step works on those that still have words.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), "right")
    back = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(starts), scores.shape[1]))
    for step, n in enumerate(active):
        now, at = total[:n], starts[:n] + step
        best = now.argmax(axis=1)
        changed = (now[np.arange(n), best] - penalty)[:, None]
        back[at] = np.where(now >= changed, own, best[:, None])
        total[:n] = np.maximum(now, changed) + scores[at]
    label = np.zeros(len(scores), np.int16)
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        at = starts[: active[step]] + step
        label[at] = state[: active[step]]
        state[: active[step]] = back[at, state[: active[step]]]
    return label


def _labelled(batch: pa.RecordBatch, model: Model) -> pa.RecordBatch:
    found = wa.words(batch.column("text"), LETTERS)
    n, languages = batch.num_rows, np.array([*model.languages, UNKNOWN], dtype=object)
    if len(found.starts) and model.languages:
        grams, inside = _trigrams(found)
        scores = np.stack([np.add.reduceat(cells[grams] * inside, found.starts) for cells in model.cells], axis=1)
        scripts = _scripts(found)
        # a word of symbols alone says nothing about the language
        plain = np.concatenate([[0], np.cumsum(LETTERS[found.data] & (found.data < 128))])
        symbols = (scripts == _SCRIPT_NAMES.index("symbols")) & (plain[found.ends] == plain[found.starts])
        fits = model.scripts[scripts]
        fits |= ~fits.any(axis=1, keepdims=True)
        scores = np.where(fits, scores - scores.max(axis=1, keepdims=True), -50.0)
        scores[symbols] = 0
        label = best_path(scores, found.first, SWITCH_PENALTY)
    else:
        label = np.full(len(found.starts), len(model.languages), np.int16)
        symbols = np.zeros(len(found.starts), bool)
    text = np.repeat(np.arange(n), found.counts)
    letters = np.zeros((n, len(languages)))
    np.add.at(letters, (text, label), np.where(symbols, 0, found.ends - found.starts))
    total = letters.sum(axis=1)
    best = np.where(total > 0, letters.argmax(axis=1), len(model.languages))
    plain = np.concatenate([[0], np.cumsum(LETTERS[found.data] & (found.data < 128))])[found.offsets]
    for i in np.flatnonzero((total > 0) & (np.diff(plain) == 0)):  # non-ASCII characters need not be letters
        if not any(map(str.isalpha, batch.column("text")[i].as_py())):
            best[i] = len(model.languages)
    score = np.where(best < len(model.languages), letters[np.arange(n), best] / np.maximum(total, 1), 0.0)
    opens = np.flatnonzero(np.diff(label, prepend=-1) | np.diff(text, prepend=-1)) if len(label) else np.zeros(0, int)
    sizes = np.diff(np.append(opens, len(label)))
    spans = pa.StructArray.from_arrays(
        [pa.array(languages[label[opens]], pa.string()), pa.array(opens - found.first[text[opens]], pa.int64()), pa.array(sizes, pa.int64())],
        ["lang", "first_word", "n_words"],
    )
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, found.first), pa.int32()), spans)
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array(languages[best], pa.string()), pa.array(score), spans],
        [*batch.schema.names, "lang_pred", "score", "lang_spans"],
    )


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred, score and lang_spans to every row.

    ``lang_pred`` is the language of most letters, ``score`` its share of them,
    and ``lang_spans`` lists (lang, first_word, n_words) over the words of
    letters. A null text, or one without letters, is `und` with score 0. Only
    the text is looked at; columns of these names are replaced.
    """
    kept = documents.drop("lang_pred", "score", "lang_spans")
    # a plain tuple, since broadcast values do not carry the code of their classes
    shared = kept.sparkSession.sparkContext.broadcast(tuple(model))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for batch in wa.slices(batches, "text", 4 << 20):
            yield _labelled(batch, own)

    spans = "array<struct<lang: string, first_word: long, n_words: long>>"
    schema = StructType([*kept.schema, *StructType.fromDDL(f"lang_pred string, score double, lang_spans {spans}")])
    return kept.mapInArrow(labelled, schema)


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def predict_languages(documents: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, and predict all.

    Returns doc_id, held_out, lang_pred and score for every input row. A row
    without a doc_id is not held out.
    """
    model = train(documents.where(~held_out(F.col("doc_id"))))
    return identify(documents.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
