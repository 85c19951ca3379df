"""Operators that look at one text at a time, against plain Python over the same texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podium.llm import archives, fingerprints, languages, licenses, personal_data, quality
from tests.llm.documents import ODD, prose, table

SPACE = "[\x20\x09-\x0d]+"


def keyed(rows):
    return Counter((r.doc_id, *[r[c] for c in r.__fields__ if c != "doc_id" and not isinstance(r[c], list)]) for r in rows)


def test_quality_measures_equal_a_plain_count(spark):
    texts = ODD + [(20, "a b c a b c a b c\nline one\nline one\n#hash & more"), (21, prose(21, 200))]
    rows = quality.quality_report(table(spark, texts)).collect()
    expected = Counter()
    for doc_id, text in texts:
        text = text or ""
        words = [w for w in re.split(SPACE, text) if w]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.sub(SPACE, "", line)]
        expected[doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)] += 1
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert found == expected


def test_quality_keeps_prose_and_rejects_junk(spark):
    prose_text = " ".join(word + " the" * (i % 5 == 0) for i, word in enumerate(prose(1, 200).split()))
    junk = " ".join(w + "###" for w in prose(2, 100).split())
    rows = {r.doc_id: r for r in quality.quality_report(table(spark, [(1, prose_text), (2, junk), (3, "too short")])).collect()}
    assert rows[1].kept and not rows[2].kept and "symbols" in rows[2].failed and rows[3].base_failed


def test_identifiers_have_exact_places(spark):
    # invented addresses and numbers
    text = "é a.b@x.example.org, 10.0.0.255 and 10.0.0.256; 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (555) 010-9999 +12 3"
    rows = {r.doc_id: r for r in personal_data.personal_data_report(table(spark, [(50, text), *ODD])).collect()}
    spans = [f"{kind}:{text.index(v)}:{text.index(v) + len(v)}" for kind, v in (("email", "a.b@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"))]
    assert rows[50].spans == ",".join(spans)
    assert rows[50].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert (rows[50].n_email, rows[50].n_ip, rows[50].n_card, rows[50].n_phone) == (1, 1, 1, 1)
    assert rows[1].spans == "" and len(rows) == 9


def test_terms_that_stand_with_one_identifier_only_are_sanitised(spark):
    # an invented nickname that always stands beside one invented address
    texts = [(i, f"{prose(i, 30)} write to zorblax at z9@mail.example.org {prose(100 + i, 30)}") for i in range(8)]
    texts += [(100 + i, f"{prose(200 + i, 40)} write to someone at the office") for i in range(40)]
    cleaned = {r.doc_id: r for r in personal_data.sanitised(table(spark, [*texts, (999, None)])).collect()}
    assert "zorblax" not in cleaned[0].text and "z9@" not in cleaned[0].text and "[email]" in cleaned[0].text
    assert cleaned[100].text == dict(texts)[100] and cleaned[999].text is None and cleaned[0].spans == "own"


def test_revealing_terms_are_sanitised_in_every_text(spark):
    # an invented nickname beside one invented address, far from it, and in a text without it
    texts = [(i, f"{prose(i, 30)} write to zor\\E(blax at z9@mail.example.org {prose(100 + i, 30)} Zor\\E(blax left") for i in range(8)]
    texts += [(50, "here ZOR\\E(BLAX and zor\\E(blaxes meet zor\\E(blax")]
    texts += [(100 + i, f"{prose(200 + i, 40)} write to someone at the office") for i in range(60)]
    documents = table(spark, texts)
    cleaned = {r.doc_id: r.text for r in personal_data.sanitised(documents).collect()}
    assert all("blax" not in cleaned[i].lower() for i in range(8))
    assert cleaned[50] == "here [word] and zor\\E(blaxes meet [word]"
    spans = {r.doc_id: r.spans for r in personal_data.personal_data_report(documents).collect()}
    assert spans[50] == "term:5:15,term:38:48" and spans[100] == ""


def test_license_phrases_stand_word_for_word(spark):
    texts = [*ODD, (30, "CC BY-NC 4.0. All rights reserved; cc by"), (31, "general public domain license"), (32, "Licensed under the new Apache License, Version 2.0")]
    rows = {r.doc_id: r for r in licenses.license_report(table(spark, texts)).collect()}
    assert (rows[30].n_base, rows[30].first_word, rows[30].last_word, rows[30].base_labels) == (3, 0, 8, "cc-by,reserved")
    assert rows[31].n_base == 0 and rows[31].labels == "" and rows[31].first_word is None
    assert rows[32].labels == "apache" and rows[32].base_labels == "" and 0.7 <= rows[32].score < 1
    assert rows[1].n_words == 0 and licenses.license_report(table(spark, texts)).count() == len(texts)


def test_license_notices_equal_a_plain_comparison(spark):
    rng = random.Random(9)
    notices = [t for t in licenses.TEMPLATES if not t.phrase]
    texts = [(1, "Subject to the terms of the terms of the terms of the terms of the deal")]
    for doc_id in range(2, 80):
        words = prose(doc_id, 20).split()
        for notice in rng.choices(notices, k=rng.randint(1, 2)):
            own = [word for word in notice.words.split() if rng.random() > rng.choice([0, 0.1, 0.4])]
            words += own * rng.choice([1, 1, 3]) + prose(-doc_id, rng.randint(0, 9)).split()
        texts.append((doc_id, " ".join(words)))

    def share(template: str, text: str) -> float:
        """The most places of a template whose word pairs stand at most three words farther apart than there."""
        own, words = template.split(), re.findall(r"[^\x00-/:-`{-\x7f]+", text.lower())
        pairs = {i: set() for i in range(-len(own), len(words))}
        for place, pair in enumerate(zip(own, own[1:])):
            for at in range(len(words) - 1):
                if (words[at], words[at + 1]) == pair:
                    pairs[at - place].add(place)
        return max(len(set().union(*(pairs.get(i + k, set()) for k in range(licenses.DRIFT + 1)))) for i in pairs) / (len(own) - 1)

    for row in licenses.license_spans(table(spark, texts)).collect():
        text = dict(texts)[row.doc_id]
        want = {t.label for t in notices if share(t.words, text) >= licenses.LEAST_SHARE}
        assert {s.label for s in row.spans if not s.phrase} == want, text
        assert row.doc_id > 1 or not want


def test_symbols_say_nothing_about_the_language(spark):
    rows = [(i, text, lang) for i in range(20) for text, lang in [("the dog went home", "en"), ("ذهب الكلب إلى البيت", "ar")]]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = languages.identify(table(spark, [(1, "the dog 😀😀😀😀😀 went home"), (2, "😀 😀 ⇒"), (3, "ذهب 😀😀😀😀😀😀😀😀😀")]), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "en", 2: "und", 3: "ar"}


def test_identifiers_equal_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["7", "4111 1111 1111 1111", "10.0.0.1", "999.1.1.1", "a@b.co", "@", ".", " ", " ", "+49 (30) 1234-567", "+", "-", "é", "😀", "x", "12"]
    texts = [(i, "".join(rng.choices(parts, k=rng.randint(0, 200)))) for i in range(60)]
    texts.append((100, "7 , " * 200_000 + "a@b.co 4111-1111-1111-1111"))

    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def valid(kind: int, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        return [True, all(int(part) < 256 for part in value.split(".")) if kind == 1 else False, 13 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15][kind]

    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]
    found = table(spark, texts).select("doc_id", personal_data.identifiers(F.col("text")).alias("found")).collect()
    for row in found:
        want = [(kind, *m.span(), m[0]) for kind, pattern in enumerate(patterns) for m in re.finditer(pattern, dict(texts)[row.doc_id]) if valid(kind, m[0])]
        assert [tuple(one) for one in row.found] == want


def test_languages_of_held_out_and_mixed_texts(spark):
    tongues = {"xa": "ta re mi lo su ven", "xb": "gro kna zwi buk haf drim"}
    rows = [(i, prose(i, 40, tongues[lang]), lang) for i in range(200) for lang in [("xa", "xb")[i % 2]]]
    documents = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 — 34 !", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.predict_languages(documents).collect()}
    held = [r for r in rows if found[r[0]].held_out]
    assert held and all(found[i].lang_pred == lang for i, _, lang in held)
    assert found[900].lang_pred == found[901].lang_pred == "und"
    model = languages.train(documents)
    mixed = table(spark, [(1, prose(1, 30, tongues["xa"]) + " " + prose(2, 60, tongues["xb"]))])
    row = languages.identify(mixed, model).first()
    assert [s.lang for s in row.lang_spans] == ["xa", "xb"] and row.lang_pred == "xb" and row.base == "own"
    assert languages.predict_languages(documents.limit(0)).count() == 0


def test_fingerprints_estimate_similarity(spark):
    texts = [*ODD[:-1], *((100 + i, prose(i // 2, 300) + ("" if i % 2 else prose(1000 + i, 10 * i))) for i in range(40))]
    rows = fingerprints.fingerprint_report(table(spark, texts)).collect()
    ordered = sorted(((i, t or "") for i, t in texts), reverse=True)

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    errors = []
    by_id = {r.doc_id: r for r in rows}
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        if doc_id != 6:  # stands twice
            assert by_id[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            a, b = shingles(text), shingles(following)
            if a and b:
                errors.append(by_id[doc_id].near_next - len(a & b) / len(a | b))
    assert len(rows) == len(texts) and max(map(abs, errors)) < 0.2 and abs(sum(errors)) / len(errors) < 0.03


@pytest.mark.parametrize("least_bytes", [0, 20])
def test_archives_round_trip(spark, scratch, least_bytes):
    pages = [(1, "http://a.example/ x", "<p>one\r\n\r\ntwo</p> long enough"), (3, None, "é"), (2, "u", "é"), (4, "u", None), (5, "u", ""), (6, "u", "<p>one\r\n\r\ntwo</p> long enough"), (None, "u", "é")]
    folder = str(scratch / f"archives-{least_bytes}")
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, least_bytes)
    records = archives.read_archives(spark, folder)
    assert {bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()} == {h or "" for _, _, h in pages}
    types = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in archives.resolved(records).collect()}
    assert types[6] == ("revisit", 1, len(pages[0][2])) and types[1][0] == "response"
    assert types[3] == (("revisit", 2, 2) if least_bytes == 0 else ("response", None, 2))


def test_empty_tables(spark):
    empty = table(spark, [])
    for report in (quality.quality_report, personal_data.personal_data_report, licenses.license_report, fingerprints.fingerprint_report):
        assert report(empty).count() == 0
