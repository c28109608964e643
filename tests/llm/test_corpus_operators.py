"""Each corpus operator against a plain Python version, a round trip or held-out texts, on small rows with odd cases."""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from syllabus_lake.llm import (
    balanced_shards,
    curriculum,
    decontamination,
    language_filter,
    secret_ledger,
    shingle_join,
    suffix_levels,
    token_files,
    top_scores,
    web_archive,
)
from syllabus_lake.llm.tables import file_order, landed
from syllabus_lake.session import fresh_location, shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
random = np.random.default_rng(5)


def prose(n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(random.choice(list(letters), random.integers(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: near copies, exact copies, repeats, NULL, empty, blank and single-word texts."""
    base, other = prose(120), prose(150)
    words = base.split()
    texts = [base, base, " ".join([*words[:60], "changed", *words[61:]]), " ".join(words[:100]), other, other + " " + base, None, None, "", "  \n ", "one", "ONE", "two words"]
    texts += [" ".join([*words[:i], "x", *words[i + 1 :]]) for i in range(5, 115, 5)] + ["ä" * 900, "é ß " * 300]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    table = [(i, t, "s", f"clash {i}") for i, t in rows]
    return spark.createDataFrame(table, "doc_id long, text string, source string, id string").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")


def test_languages_of_held_out_texts(spark):
    made = [(i, prose(40, "abcdef" if i % 2 else "uvwxyz"), "ab" if i % 2 else "uv") for i in range(300)]
    df = spark.createDataFrame([*made, (900, None, "ab"), (901, "12 34", "uv"), (902, "", None)], "doc_id long, text string, lang string")
    df = df.withColumn("held_out", language_filter.held_out())
    model = language_filter.fit(df.where("NOT held_out"))
    told = {r.doc_id: r for r in language_filter.identify(df, model, ["doc_id", "lang", "held_out"]).collect()}
    assert len(told) == 303 and all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for i, r in told.items() if i < 900)
    assert {told[i].lang_pred for i in (900, 901, 902)} == {"und"}


def test_languages_without_labels(nothing, docs):
    model = language_filter.fit(nothing)
    assert {r.lang_pred for r in language_filter.identify(docs, model, ["doc_id"]).collect()} == {"und"}


def test_unlearned_languages_are_not_guessed(spark):
    import corpus_pipeline

    made = [(i, prose(40, "abcdef" if i % 2 else "uvwxyz"), "ab" if i % 2 else "uv") for i in range(200)]
    new = [(900, prose(60, "жзийкл"), None), (901, prose(60, "ghijkl"), None), (902, prose(40, "abcdef"), None), (903, "ab", "ab")]
    df = spark.createDataFrame([*made, *new], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, df, "").collect()}
    assert kept == {i: lang for i, _, lang in made} | {902: "ab", 903: "ab"}


def test_near_copies_match_all_pairs(docs, rows):
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}
    least = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_copies(docs).collect()}
    assert found == {i: (len(s), least[i]) for i, s in sets.items()}


def test_edited_benchmark_items_are_found(spark):
    item = prose(40).split()
    edited = [*item[:10], "new", *item[10:20], *item[22:]]
    texts = [f"{prose(50)} {' '.join(item)} {prose(9)}", f"{prose(80)}\n{' '.join(edited).upper()}, {prose(30)}", prose(300), " ".join(item[:15]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_items(docs, benchmark).collect()}
    assert found == {(0, 7): 0, (1, 7): 3}
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("n", [5, 6, 7, 15, 45])
def test_items_are_found_wherever_they_were_changed(n):
    random = np.random.default_rng(n)
    vocabulary = np.array([f"w{i}" for i in range(3000)])
    items = [random.choice(vocabulary, n).tolist() for _ in range(300)]
    ready = decontamination.prepare(list(range(300)), [" ".join(x) for x in items])
    for least, places in ((0.96, random.permuted(np.tile(np.arange(n), (300, 1)), axis=1)[:, : n // 5]), (0.75, np.tile([1], (300, 1)))):
        changed = [["new" if i in at else word for i, word in enumerate(x)] for x, at in zip(items, places.tolist(), strict=True)]
        texts = [" ".join([*random.choice(vocabulary, 30), *x, *random.choice(vocabulary, 30)]) for x in changed]
        found = {(row, item) for row, item, _ in decontamination._matches(ready, pa.array(texts))}
        assert sum((i, i) in found for i in range(300)) >= least * 300


def fewest_edits(item: list[str], text: list[str]) -> int:
    """The fewest word edits between ``item`` and any part of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (word != other), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_found_items_equal_those_of_all_comparisons():
    random = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [random.choice(vocabulary, n).tolist() for n in (5, 9, 14, 20, 33, 64, 65, 90, 140) for _ in range(4)]
    texts = []
    for item in items * 3:
        changed = [w for w in item if random.random() > 0.08]
        changed = [random.choice(vocabulary) if random.random() < 0.1 else w for w in changed]
        texts.append([*random.choice(vocabulary, 25).tolist(), *changed, *random.choice(vocabulary, 25).tolist()])
    ready = decontamination.prepare(list(range(len(items))), [" ".join(x) for x in items])
    found = {(row, item): edits for row, item, edits in decontamination._matches(ready, pa.array([" ".join(t) for t in texts]))}
    fewest = {(t, i): fewest_edits(item, text) for t, text in enumerate(texts) for i, item in enumerate(items)}
    near = {pair: n for pair, n in fewest.items() if n <= len(items[pair[1]]) // 5}
    assert found.items() <= near.items() and len(found) >= 0.95 * len(near) > 50


def test_very_long_items_are_found_by_their_parts():
    random = np.random.default_rng(4)
    vocabulary = np.array([f"w{i}" for i in range(5000)])
    item = random.choice(vocabulary, 3000).tolist()
    ready = decontamination.prepare([1, 2], [" ".join(item), "x " * 3000])
    changed = ["new" if random.random() < 0.18 else w for w in item]
    texts = [["a"] * 500 + changed + ["b"] * 500, changed[:1500], item[:2700], ["x"] * 2500]
    found = {(row, i): edits for row, i, edits in decontamination._matches(ready, pa.array([" ".join(t) for t in texts]))}
    assert found == {(0, 0): changed.count("new"), (2, 0): 300, (3, 1): 500}


def test_short_items_and_scripts_without_spaces():
    items = ["Which one?", "北京是中华人民共和国的首都。", "東京", "ภาษาไทยไม่มีช่องว่าง", "yes", "...", "YES!"]
    texts = ["so which  ONE then", "which", "one", "我们知道，北京是中华人民共和国首都，对吗", "私は東京に住む", "京東", "เขาว่าภาษาไทยไม่มีช่องว่างนะ", "oh, yes yes", None, "𠮷野家 yes"]
    found = sorted(decontamination._matches(decontamination.prepare(list("abcdefg"), items), pa.array(texts)))
    assert found == [(0, 0, 0), (3, 1, 1), (4, 2, 0), (6, 3, 0), (7, 4, 0), (7, 5, 0), (9, 4, 0), (9, 5, 0)]


def test_ledger_scans_each_blob_once(spark):
    # Made-up credentials.
    key = "AKIA" + "Q7" * 8
    first = spark.createDataFrame([("a", 1, f"token = abcdefgh1 {key}"), ("b", 1, "password: short"), ("c", 1, None)], "path string, version int, text string")
    later = spark.createDataFrame([("a", 2, "0123456789abcdef" * 2), ("d", 2, f"token = abcdefgh1 {key}")], "path string, version int, text string")
    ledger = secret_ledger.Ledger(spark, fresh_location(spark, "ledger"))
    found = {r.path: [tuple(s) for s in r.spans] for r in ledger.scan(first).collect()}
    assert found == {"a": [("assign", 0, 17), ("access", 18, 38)], "b": [], "c": []}
    again = {r.path: [s.kind for s in r.spans] for r in ledger.scan(later).collect()}
    assert again == {"a": ["hex"], "d": ["assign", "access"]} and ledger.scanned().count() == 4


def test_archives_survive_damage():
    pages = [f"<p>{prose(200)}</p>".encode() for _ in range(6)]
    records = [web_archive.make_record(i, f"http://x/{i}\r\nX: y", page, None, "2027-01-01T00:00:00Z") for i, page in enumerate(pages)]
    whole = b"".join(records)
    assert [r["payload"] for r in web_archive.salvage(io.BytesIO(whole))] == pages
    hurt = bytearray(whole)  # deliberately corrupted
    hurt[len(records[0]) + 60] ^= 0xFF
    hurt = bytes(hurt[: -len(records[5]) // 2])
    found = list(web_archive.salvage(io.BytesIO(hurt)))
    assert [r["payload"] for r in found if "payload" in r] == [pages[i] for i in (0, 2, 3, 4)]
    gaps = [(r["start"], r["end"]) for r in found if "problem" in r]
    assert gaps == [(len(records[0]), len(records[0]) + len(records[1])), (sum(map(len, records[:5])), len(hurt))]


def test_archives_hold_long_addresses():
    url = "data:text/plain," + "x" * 300_000
    record = web_archive.make_record(1, url, b"page", None, "2027-01-01T00:00:00Z")
    for data in (record, gzip.decompress(record)):
        assert [(r.get("uri"), r.get("payload")) for r in web_archive.salvage(io.BytesIO(data * 2))] == [(url, b"page")] * 2


def test_equal_pages_are_stored_once(spark):
    table = [(1, None, "same"), (2, "http://b", "same"), (3, "http://c", None), (2**62 + 5, "http://d", "ä"), (5, "http://e", "")]
    pages = spark.createDataFrame(table, "page_id long, url string, html string")
    files = web_archive.write_archives(pages, fresh_location(spark, "archives"))
    read = web_archive.read_archives(files).select("*", web_archive.record_page_id(F.col("record_id")).alias("page"), web_archive.record_page_id(F.col("refers_to")).alias("of"))
    found = {r.page: (r.record_type, r.of, r.payload_bytes) for r in read.collect()}
    assert found == {1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 5, 0), 5: ("response", None, 0), 2**62 + 5: ("response", None, 2)}


def test_top_scores_match_brute_force(spark):
    vectors = {i: random.integers(-3, 4, 6).tolist() for i in range(60)} | {60: [1], 61: []}
    df = spark.createDataFrame([*vectors.items(), (62, None)], "vec_id long, weights array<long>")
    score = lambda a, b: sum(x * y for x, y in zip(vectors[a], vectors[b], strict=False))
    best = {q: sorted((-score(q, i), i) for i in vectors if i != q)[:10] for q in vectors if q % 20 == 0}
    expected = {(q, n + 1, i, -s) for q, found in best.items() for n, (s, i) in enumerate(found)}
    assert {tuple(r) for r in top_scores.top_scores(df, F.col("vec_id") % 20 == 0, block_rows=25).collect()} == expected


def test_repeated_strings_match_brute_force(docs, rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen: dict[bytes, int] = {}
    for _, t in texts:
        for k in range(len(t) - 399):
            seen[t[k : k + 400]] = seen.get(t[k : k + 400], 0) + 1
    expected = {}
    for i, t in texts:
        gone = {b for k in range(len(t) - 399) if seen[t[k : k + 400]] > 1 for b in range(k, k + 400)}
        expected[i] = (len(t), hashlib.sha256(bytes(b for k, b in enumerate(t) if k not in gone)).hexdigest())
    found = {r.doc_id: (r.n_bytes, hashlib.sha256(r.kept).hexdigest()) for r in suffix_levels.without_repeats(docs).collect()}
    assert found == expected


def test_search_for_repeated_strings_keeps_little_on_disk(spark):
    """Intermediate tables take a fraction of the room of the texts, with a passage that many of them share."""
    letters = np.random.default_rng(7).integers(97, 123, (201, 12_000), dtype=np.uint8)
    shared = letters[200, :600].tobytes().decode()
    texts = [row.tobytes().decode() for row in letters[:200]]
    table = spark.createDataFrame([(i, t[:5000] + shared + t[5000:] if i % 2 else t) for i, t in enumerate(texts)], "doc_id long, text string")
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    found = {r.doc_id: r.spans for r in suffix_levels.without_repeats(table.repartition(4)).select("doc_id", "spans").collect()}
    kept = sum(f.stat().st_size for f in set(folder.rglob("*.parquet")) - before)
    assert all(len(found[i]) == i % 2 for i in range(200)) and all(s.start <= 5000 and s.end >= 5600 for i in range(1, 200, 2) for s in found[i])
    assert 0 < kept < sum(map(len, texts)) / 2


def test_shards_are_even_and_keep_copies_together(spark, docs, nothing):
    copies = spark.createDataFrame([(1000 + i, f"text {i // 4}" if i < 60 else "hot") for i in range(160)], "doc_id long, text string")
    placed = balanced_shards.balanced_shards(docs.select("doc_id", "text").unionByName(copies), 4).collect()
    by_shard = [sorted(r.slot for r in placed if r.shard == s) for s in range(4)]
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1 and all(s == list(range(len(s))) for s in by_shard)
    small = [{r.shard for r in placed if 1000 + 4 * g <= r.doc_id < 1004 + 4 * g} for g in range(15)]
    assert sum(len(s) > 1 for s in small) <= 3
    assert balanced_shards.balanced_shards(nothing).count() == 0


def test_shards_keep_copies_together_when_every_document_has_one(spark):
    twice = spark.range(6000).select(F.col("id").alias("doc_id"), (F.col("id") % 3000).cast("string").alias("text"))
    placed = balanced_shards.balanced_shards(twice).collect()
    shard = {r.doc_id: r.shard for r in placed}
    assert len(placed) == len(shard) == 6000 and {list(shard.values()).count(s) for s in range(8)} == {750}
    assert sum(shard[i] != shard[i + 3000] for i in range(3000)) <= 16


@pytest.mark.parametrize("text", ["a  b", " a", "a ", "a \n b", "don't  stop<|endoftext|> now", "x  <|endoftext|>", "  é\x1c 12 a.b", "", " " * 5, "a\n\nb c"])
def test_words_encode_as_whole_texts(text):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(token_files.tokenizer_text())
    encode = token_files.Encoder(token_files.tokenizer_text())
    texts = [text, text + " " + text, "b " + text]
    assert [x.tolist() for x in encode(texts)] == [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_token_frames_round_trip():
    ids = np.concatenate([np.zeros(50), random.integers(0, 90_000, 200_001)]).astype(np.uint32)
    docs, counts, back = token_files.unpack(pa.BufferReader(token_files.pack(np.array([4, 9]), np.array([50, 200_001]), ids)))
    assert docs.tolist() == [4, 9] and counts.tolist() == [50, 200_001] and np.array_equal(back, ids)


def test_token_files_follow_the_document_order(docs, rows, nothing):
    found = token_files.token_digests(docs).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    assert token_files.token_digests(nothing).count() == 0


def test_sources_meet_their_targets(spark, nothing):
    sources = ["a", "b", "c", "d", None]
    table = [(i, sources[min(i % 9, 4)], "w " * (1 + i % 7)) for i in range(3000)] + [(9000, "e", None), (9001, "e", ""), (9002, "a", None)]
    mixed = curriculum.mix(spark.createDataFrame(table, "doc_id long, source string, text string"))
    rows = {r.doc_id: r for r in mixed.collect()}
    assert len(rows) == len(table) and all(r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"] and len(r.times) == r.copies for r in rows.values())
    sizes = {s: sum(rows[i]["size"] for i, of, _ in table if of == s) for s in [*sources, "e"]}
    weights, limits = {"a": 5, "b": 2, "c": 1, "d": 5, "e": 2, None: 1}, {s: 3 * n for s, n in sizes.items()}
    full: set = set()
    while True:  # reshare what is cut until no source is above its limit
        left = sum(sizes.values()) - sum(limits[s] for s in full)
        share = {s: limits[s] if s in full else left * w / sum(w for s, w in weights.items() if s not in full) for s, w in weights.items()}
        if not (over := {s for s in share if s not in full and share[s] > limits[s]}):
            break
        full |= over
    for s in sizes:
        taken = sum(rows[i].taken for i, of, _ in table if of == s)
        assert abs(taken - share[s]) <= 7 and all(abs(rows[i].target - share[s]) < 1e-6 for i, of, _ in table if of == s)
    assert all(0 <= t <= 1 for r in rows.values() for t in r.times)
    assert curriculum.mix(nothing).count() == 0


def test_mixed_documents_come_in_training_order(spark):
    rows = curriculum.mixed_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    places = [(r.times[0] if r.times else 2, r.doc_id) for r in rows]
    assert len(places) > 50 and places == sorted(places)


def test_pipeline_on_a_table_folder(spark):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and result.count() > 50


def test_pipeline_writes_tokens_in_training_order(spark, docs):
    import corpus_pipeline

    mixed = landed(corpus_pipeline.mix_sources(spark, docs.select("doc_id", "text", "source"), ""), "mixed")
    times = {r.doc_id: r.times for r in curriculum.mix(docs).collect()}
    expected = [i for _, i in sorted((t, i) for i, found in times.items() for t in found)]
    assert expected != sorted(expected)
    assert [r.doc_id for r in corpus_pipeline.write_token_files(spark, mixed, "").orderBy("start").collect()] == expected

    table = spark.range(40).select((39 - F.col("id")).alias("doc_id"), F.lit("a b").alias("text")).repartitionByRange(12, F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"))
    placed = token_files.token_digests(landed(table, "descending"), file_order()).orderBy("start").collect()
    assert [r.doc_id for r in placed] == list(range(39, -1, -1))


def test_encoder_forgets_late_words(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "KEPT_WORDS", 20)
    whole, encode = Tokenizer.from_str(token_files.tokenizer_text()), token_files.Encoder(token_files.tokenizer_text())
    for text in [prose(30) for _ in range(6)]:
        assert encode([text, text])[1].tolist() == whole.encode(text, add_special_tokens=False).ids
