"""Text operators against plain Python on small rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import (contamination, licences, main_text, packing, repeated_text, similar_documents, sketches,
                         token_files, toxicity, web_archive)
from blotter.llm.set_trie import SetTrie
from blotter.llm.words import split_words, word_hashes

WORDS = [f"word{i}" for i in range(400)]
PASSAGE = " ".join(f"shared{i}" for i in range(40))
LONG = " ".join(np.random.default_rng(5).choice(WORDS, 30_000))
TEXTS = [None, "", "  \n ", "One.", " ".join(WORDS[:100]), " ".join(WORDS[:100]), " ".join([*WORDS[:99], "Other"]),
         f"{' '.join(WORDS[100:150])}\n{PASSAGE}\t{' '.join(WORDS[150:160])}", f"{PASSAGE} end  é x", LONG, "la " * 80,
         "An end<|endoftext|> and  <|endoftext|>more"]
SCHEMA = "doc_id long, text string, key string, words string, hash long"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, two of them equal, with extra columns named like those the operators make."""
    rows = [(i, t, "k", "w", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_files_return_the_ids_of_the_tokenizer(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, path, 0)
    rows = sorted(token_files.read_documents(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*range(len(TEXTS)), 4])
    at = 0
    for row in rows:
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    file = token_files.TokenFile(files.orderBy("start").first().location)
    whole = file.tokens(0, file.n_tokens)
    assert all(file.tokens(i, i + 1)[0] == whole[i] for i in range(0, file.n_tokens, 997))
    assert token_files.read_documents(token_files.write_token_files(empty, path, 0)).count() == 0


def test_packing_places_every_piece_once_without_gaps(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, 1)
    rows = sorted(packing.pack(pieces).collect(), key=lambda r: (r.sequence_id, r.offset))
    assert len(rows) == pieces.count()
    ends = {}
    for row in rows:
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 4096
    assert len(ends) == -(-sum(ends.values()) // 4096)
    assert packing.pack(packing.token_pieces(empty, path, 1)).count() == 0


def test_repeated_passages_match_a_plain_count(docs, empty):
    rows = repeated_text.remove_repeats(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    texts = [*TEXTS, TEXTS[4]]
    seen = Counter(tuple(w[i:i + 35]) for t in texts for w in [words(t)] for i in range(len(w) - 34))
    for row in rows:
        own = words(TEXTS[row.doc_id])
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert words(row.text) == [w for i, w in enumerate(own) if i not in gone]
        assert gone or row.text == TEXTS[row.doc_id]
    assert repeated_text.remove_repeats(empty).count() == 0


def test_a_common_phrase_in_very_many_different_texts_is_no_repeat(spark):
    phrase = " ".join(WORDS[:34])
    ids = spark.range(70_000).withColumnRenamed("id", "doc_id")
    docs = ids.select("doc_id", F.concat_ws(" ", F.concat(F.lit("a"), F.greatest("doc_id", F.lit(1))), F.lit(phrase),
                                            F.concat(F.lit("b"), "doc_id")).alias("text"))
    removed = repeated_text.remove_repeats(docs).where("n_removed > 0").collect()
    assert {(r.doc_id, r.n_removed, r.text) for r in removed} == {(0, 35, "b0"), (1, 35, "b1")}


def test_similar_documents_match_all_pairs(docs, empty):
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents.similar_documents(docs).collect()}
    assert {(d, c) for d, _, c in found} == {(i, {5: 4, 6: 4}.get(i, i)) for i in range(len(TEXTS))}
    assert {n for d, n, _ in found if d in (0, 1, 2)} == {0} and (3, 1, 3) in found and (4, 96, 4) in found
    kept = similar_documents.without_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(len(TEXTS))} - {5, 6}
    assert similar_documents.similar_documents(empty).count() == 0


def test_copies_in_partitions_of_their_own_are_all_grouped(spark):
    rows = spark.range(0, 6, 1, 6).select(F.col("id").alias("doc_id"), F.lit(PASSAGE).alias("text"))
    found = similar_documents.similar_documents(rows).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i, 0) for i in range(6)]


def test_rows_without_an_id_keep_their_links(spark):
    near = " ".join([*WORDS[:99], "Other"])
    rows = [(None, TEXTS[4]), (7, TEXTS[4]), (8, near), (None, LONG), (None, ""), (None, None)]
    found = similar_documents.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {(None, 7): 1, (7, 7): 1, (8, 7): 1, (None, None): 3}


def test_one_of_several_equal_rows_stays_whole(spark):
    rows = [(1, TEXTS[4]), (1, TEXTS[4]), (None, LONG), (None, LONG), (None, PASSAGE), (None, ""), (None, ""), (2, None)]
    kept = similar_documents.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    done = repeated_text.remove_repeats(kept).collect()
    assert Counter((r.doc_id, r.text, r.n_removed) for r in done) == {
        (1, TEXTS[4], 0): 1, (None, LONG, 0): 1, (None, PASSAGE, 0): 1, (None, "", 0): 2, (2, None, 0): 1}


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_trie_connects_the_same_sets_as_all_pairs(percent):
    random = np.random.default_rng(percent)
    base = random.integers(0, 99, 50).astype(np.uint64)
    sets = [np.unique(np.append(base[random.random(50) > 0.1], random.integers(0, 9, 2).astype(np.uint64))) for _ in range(40)]

    def groups(pairs):
        group = list(range(len(sets)))
        for a, b in pairs:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == h) for h in group}

    exact = [(i, j) for i in range(40) for j in range(i)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= percent * len(np.union1d(sets[i], sets[j]))]
    assert groups(SetTrie(sets).links(percent)) == groups(exact)


def test_benchmark_passages_are_found(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, "One"), (3, None), (4, "..."), (5, "not there")], "item_id long, text string")
    rows = {r.doc_id: r for r in contamination.find_hits(docs, items).collect()}
    assert {d for d, r in rows.items() if r.hit_positions} == {3, 7, 8}
    assert sorted(rows[7].hit_positions) == list(range(51, 91)) and rows[7]["items"] == ["1"]
    assert {r.doc_id for r in contamination.without_contaminated(docs.drop("words"), items).collect()} == {*range(len(TEXTS))} - {3, 7, 8}
    cut = {r.doc_id: r.text for r in contamination.without_hit_words(docs.drop("words"), items).collect()}
    assert words(cut[7]) == WORDS[100:160] and cut[0] is None
    assert contamination.find_hits(empty, items).count() == 0
    assert contamination.find_hits(docs.drop("words"), items.limit(0)).count() == len(TEXTS) + 1


def test_sketches_estimate_resemblance(spark):
    a, b = " ".join(WORDS[:300]), " ".join(WORDS[100:400])
    row = spark.createDataFrame([(a, b, None)], "a string, b string, n string").select(
        *[sketches.sketch(F.col(c)).alias(c) for c in "abn"]).select(
        "*", sketches.resemblance(F.col("a"), F.col("b")).alias("r"), sketches.containment(F.col("a"), F.col("b")).alias("c"),
        sketches.distinct_shingles(F.col("a")).alias("d"), sketches.resemblance(F.col("n"), F.col("n")).alias("e")).first()
    assert abs(row.r - 196 / 396) < 0.15 and abs(row.c - 196 / 296) < 0.2 and abs(row.d - 296) < 90
    assert row.n == [] and row.e == 1.0
    parts = spark.createDataFrame([("x", row.a), ("x", row.b), ("y", [])], "k string, sketch array<long>")
    assert [tuple(r) for r in sketches.merge_by(parts, ["k"]).collect()] == [("x", sorted({*row.a, *row.b})[:128])]


def test_licence_notices_are_found_on_their_line(spark, empty):
    mit = next(r.wording for r in licences.known_wordings(spark).collect() if len(r.wording) > 900 and r.licence == "MIT")
    rows = [(1, f"{PASSAGE}\nReleased under the MIT License."), (2, mit.replace(" ", "\n")), (3, None), (4, PASSAGE)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.dice, r.line) for r in found} == {(1, "MIT", 1.0, 2), (2, "MIT", 1.0, 0)}
    assert licences.find_licences(empty).count() == 0


def test_licences_are_found_across_lines_and_inside_longer_ones(spark):
    known = licences.known_wordings(spark).collect()
    longest = {r.licence: r.wording for r in sorted(known, key=lambda r: len(r.wording))}
    header = "# " + longest["MIT"].replace(", ", ",\n# ")
    code = "\n".join(f"{w} = {w}" for w in WORDS)
    rows = [(1, f"{code}\n{header}\n{code}"), (2, f"{PASSAGE}\n{PASSAGE} released under the MIT License. {PASSAGE}"),
            (3, f"{code}\n{longest['GPL-3.0']}"), (4, code), (1, f"{code}\n{header}\n{code}")]
    found = {(r.doc_id, r.licence): (r.dice, r.line) for r in
             licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(longest["GPL-3.0"].split()) > 5000
    assert found == {(1, "MIT"): (1.0, 401), (2, "MIT"): (1.0, 2), (3, "GPL-3.0"): (1.0, 401)}


def test_runs_count_repeated_pairs_like_a_plain_search(spark):
    random = np.random.default_rng(3)
    text, wording = [" ".join(random.choice(["a", "b", "c"], n)) for n in (200, 21)]

    def pairs(ws):
        return Counter(zip(ws, ws[1:]))

    own, known = text.split(), wording.split()
    best = max((pairs(own[i:i + 21]) & pairs(known)).total() / 20 for i in range(180))
    found = licences.find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                   spark.createDataFrame([("L", wording)], "licence string, wording string"), 0.5).collect()
    assert [(r.licence, r.dice) for r in found] == [("L", best)]


def test_archives_give_pages_back(spark):
    rows = [(1, "http://a/", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b/ c", None), (4, "x", "é\r\n\r\n" * 90_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = web_archive.write_archives(pages)
    found = {r.page_id: r for r in web_archive.read_archives(index).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: None, 4: None}
    place = index.where("page_id = 4").first()
    assert web_archive.Archive(place.location).record(place.frame, place.offset)[1] == rows[3][2].encode()
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0))).count() == 0


def test_main_text_leaves_the_rest_of_the_page_out(spark):
    page = ("<html><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'><p>We use cookies.</p></div><article><h1>A &amp; B</h1>"
            "<p>First <b>bold\n text<p>Second<br>line<script>var a='<p>no</p>'</script></article><aside>More</aside><footer>&copy; x</footer>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "a < b"), (1, "u", page)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found if r.page_id == 1] == ["A & B\n\nFirst bold text\n\nSecond line"] * 2
    assert {r.text for r in found if r.page_id in (2, 3)} == {""}


def test_toxic_sentences_are_learnt_from_document_labels(spark):
    random = np.random.default_rng(1)
    texts = [". ".join(" ".join(random.choice(WORDS, 8)) for _ in range(5)) for _ in range(400)]
    rows = [(i, f"{t}. you awful person. {t}" if i % 4 == 0 else t) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(0, None), (None, 1)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score_documents(docs, toxicity.fit(docs, labels)).collect()}
    assert all((found[i].score >= toxicity.TOXIC_SCORE) == (i % 4 == 0) for i in range(200, 400))
    assert found[204].worst_sentence == "you awful person" and found[900].score == found[901].score == 0
    assert toxicity.fit(docs, labels.limit(0)).words.size == 0


def test_damaged_payload_stops_reading(spark, monkeypatch):
    pages = spark.createDataFrame([(1, "http://a.test/", "<p>one</p>")], "page_id long, url string, html string")
    made = web_archive.warc_record
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 1)
    record = made(1, "http://a.test/", b"<p>one</p>", web_archive.payload_digest(b"<p>one</p>"), None)
    fields, payload, end = web_archive.parse_record(record)
    assert (payload, end) == (b"<p>one</p>", len(record))
    index = web_archive.write_archives(pages)
    location = index.first().location.removeprefix("file:")
    import zstandard
    frame = zstandard.ZstdCompressor().compress(record.replace(b"one", b"two"))
    with open(location, "wb") as out:  # the same record with another payload under its old digest
        out.write(frame + web_archive.seek_table([(len(frame), len(record))]))
    with pytest.raises(Exception, match="is damaged"):
        web_archive.read_archives(index).collect()


def test_long_near_copies_are_linked_in_one_partition(spark):
    words = [f"n{i}" for i in range(300_000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:-9], "other"]))], "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        found = similar_documents.similar_documents(docs.repartition(2, "doc_id"))
        assert {r.component_id for r in found.collect()} == {1}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_without_toxic_judges_rows_without_an_id(spark):
    # Made-up texts; "zorgh" stands for an insult.
    rows = [(i, f"You {'zorgh' if i % 3 == 0 else 'friend'} number {i}.", int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "You zorgh."), (None, "Hello friend."), (None, None)],
                                 "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    kept = toxicity.without_toxic(docs, model).collect()
    assert len(kept) == 202 and not [r for r in kept if "zorgh" in (r.text or "")]


def test_sentences_of_a_large_batch_take_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": [LONG[:4_000]] * 2_000})
    tracemalloc.start()
    try:
        texts = sum(len(np.unique(found.text)) for _, found in toxicity.with_sentences(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert texts == 2_000 and peak < 64 << 20


def test_hashing_many_words_takes_little_memory():
    found = split_words(pa.array([LONG, "x" * (1 << 19), None, "Word1 x"] + [LONG] * 30))
    tracemalloc.start()
    try:
        hashes = word_hashes(found, lower=True)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    first = found.first
    assert all((hashes[first[i]:first[i + 1]] == hashes[:first[1]]).all() for i in range(4, 34))
    assert hashes[first[3]] == word_hashes(split_words(pa.array(["word1"])))[0]
    assert len(found.data) > 6 << 20 and peak < 64 << 20


def test_documents_are_joined_with_their_hits_without_their_words(spark, capsys):
    docs = spark.createDataFrame([(1, PASSAGE), (2, LONG)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", PASSAGE)], "item_id string, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        contamination.find_hits(docs, benchmark).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) Exchange\s+Input \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert [re.sub(r"#\d+L?", "", m) for m in moved if " text#" in m] == ["doc_id, text, _text_hash"]
