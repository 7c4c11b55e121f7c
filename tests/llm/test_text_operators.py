"""Text operators against plain-Python versions, on small tables with odd rows.

All texts here are made up for the tests, the mail address and the notices in
damaged wording included.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from pedalstat.llm import (byte_bpe, decontamination, license_scan, near_duplicates, pieces, quality_rules, shards,
                           substring_dedup, token_counts, token_records, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, chunk string, row_key int, n_words int"


def words(text):
    return WORD.findall(text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_rows():
    """Random prose with copies, near copies, shared passages, nulls, blanks, repeated ids and one long text."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = prose(60)
    rows = [(i, prose(rng.randint(1, 120))) for i in range(60)]
    rows += [(100 + i, rows[i % 7][1]) for i in range(20)]
    for i in range(20):
        text = rows[20 + i % 5][1].split()
        text[rng.randrange(len(text))] = "changed"
        rows.append((200 + i, " \n".join(text)))
    rows += [(300 + i, f"{prose(9)}\n{shared}\n{prose(9)}") for i in range(15)]
    rows += [(400, None), (401, ""), (402, " \n\t "), (403, "One"), (404, "one"), (405, "x" * 1_500_000 + " " + shared),
             (406, prose(30_000)), (20, rows[20][1]), (20, prose(40)), (None, shared), (None, None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 1, 2) for i, text in made_up_rows()]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("period", substring_dedup.DIFFERENCE_COVERS)
def test_difference_covers_reach_every_offset(period):
    cover = substring_dedup.DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("width", [2, 5, 13, 50])
def test_repeated_passages(docs, width):
    last = float("inf")
    rows, first = made_up_rows(), {}
    for i, text in rows:
        w = words(text)
        for k in range(len(w) - width + 1):
            key = tuple(w[k:k + width])
            first[key] = min(first.get(key, last), last if i is None else i)
    expected = Counter()
    for i, text in rows:
        w, gone = words(text), set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k:k + width])] < (last if i is None else i):
                gone.update(range(k, k + width))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i, text is None, kept, len(w), len(gone)] += 1
    cut = substring_dedup.remove_repeated_passages(docs, width=width)
    assert cut.columns == ["doc_id", "text", "chunk", "row_key", "n_words", "n_removed"]
    assert Counter((r.doc_id, r.text is None, " ".join(words(r.text)), r.n_words, r.n_removed) for r in cut.collect()) == expected


def test_near_duplicate_groups(docs):
    rows = made_up_rows()
    sets = []
    for _, text in rows:
        w = words(lower(text))
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    least = {}
    for (i, _), r in zip(rows, root):
        least[r] = min((x for x in (least.get(r), i) if x is not None), default=None)
    expected = Counter((i, len(s), least[r], i == least[r]) for (i, _), s, r in zip(rows, sets, root))
    got = near_duplicates.near_duplicate_groups(docs)
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got.collect()) == expected

    left = near_duplicates.one_of_each_group(docs, width=4)
    assert left.columns == docs.columns
    groups = {r for r, s in zip(root, sets) if s}
    blank = {(i, text) for (i, text), s in zip(rows, sets) if not s}
    assert left.count() == len(groups) + len(blank)


@pytest.mark.parametrize("percent, shared, own", [(50, 60, 30), (20, 30, 60)])
def test_pairs_just_at_a_lower_similarity_are_linked(spark, percent, shared, own):
    rows = []
    for pair in range(40):
        for side in (0, 1):
            text = [f"p{pair}s{k}" for k in range(shared)] + [f"p{pair}o{side}x{k}" for k in range(own)]
            rows.append((2 * pair + side, " ".join(text)))
    groups = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=percent)
    assert {(r.doc_id, r.component_id) for r in groups.collect()} == {(i, i - i % 2) for i, _ in rows}


def test_parities_differ_no_more_than_sets():
    rng = np.random.default_rng(1)
    for size in (1, 50, 511):
        x = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        y = np.unique(np.concatenate((x[size // 3:], rng.integers(0, 1 << 63, 5, dtype=np.uint64))))
        if len(y) < near_duplicates.FULLY_SKETCHED:
            bits = near_duplicates._parity(np.unique(x)) ^ near_duplicates._parity(y)
            assert sum(int(b).bit_count() for b in bits.view(np.uint64)) <= len(np.setxor1d(x, y))


def test_counts_for_quality_rules(spark, docs):
    texts = [t for _, t in made_up_rows()] + ["a\nb\na\n\n\na", "# a $ b\r\n<c>", "x y z x y z x y", "A!! B!!"]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    for r in frame.select("doc_id", quality_rules.text_counts(frame["text"]).alias("c")).collect():
        text = texts[r.doc_id] or ""
        w = words(text)
        windows = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        assert tuple(r.c)[:5] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                                  len(lines) - len(set(lines)), len(repeated))


def test_rules_separate_held_out_documents(spark):
    rng = random.Random(3)

    def text(good):
        w = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 90))]
        return " ".join(w) if good else rng.choice([" | ".join(w), " ".join(x.upper() + "!!" for x in w), " ".join(w[:5] * 9)])

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs, labels = frame.select("doc_id", "text"), frame.where("doc_id < 600").select("doc_id", "quality")
    kept = {r.doc_id for r in quality_rules.accepted_documents(docs, labels).where("doc_id >= 600").collect()}
    right = sum((i in kept) == bool(good) for i, _, good in rows[600:])
    assert right >= 0.97 * 300
    assert quality_rules.accepted_documents(docs, labels.limit(0)).count() == 900


def test_longer_texts_of_repeated_words_are_dropped_without_labels(spark):
    texts = ["over and over again " * 20, "la la la la", " ".join(f"w{k}" for k in range(80)), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id for r in quality_rules.accepted_documents(docs, labels).collect()} == {1, 2, 3, 4}


def test_shards(docs):
    rows = shards.assign_shards(docs, shards=4).collect()
    slots, places = {}, {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for r in rows:
        if r.size > 8:
            places.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert len(rows) == len(made_up_rows()) and all(len(p) == 1 for p in places.values())


def test_smallest_cuts():
    rng = random.Random(5)
    for _ in range(200):
        sizes = [rng.randint(0, 9) for _ in range(rng.randint(0, 7))]
        cuts = [0, *shards.smallest_cuts(sizes, 3), len(sizes)]
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:]))
                   for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1))
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.default_ranks()


def test_chunks_and_edits_encode_like_whole_texts(ranks, monkeypatch):
    import tiktoken

    whole = tiktoken.Encoding("whole", pat_str=pieces.PATTERN, mergeable_ranks=pieces.rank_file(ranks), special_tokens={})
    ids, rng = pieces.rank_pieces(ranks), random.Random(11)
    letters = "ab1'.s \n\t　\x85\x1c \xa0éß漢😀!<|>"
    monkeypatch.setattr(token_counts, "SEGMENT", 3)
    for _ in range(500):
        text = "".join(rng.choices(letters, k=rng.randrange(80)))
        expected = pieces.packed(whole.encode_ordinary(text))
        for chunk, overlap in ((5, 3), (20, 10)):
            assert b"".join(ids[p] for p in byte_bpe.chunked_pieces(text, chunk, overlap)) == expected
        tree = token_counts.SegmentTree.of(text, ids)
        for _ in range(3):
            places = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randrange(4)))
            edits = [(start, stop, "".join(rng.choices(letters, k=rng.randrange(4))))
                     for start, stop in zip(places[::2], places[1::2])]
            tree.edit(text, edits, ids)
            for start, stop, replacement in reversed(edits):
                text = text[:start] + replacement + text[stop:]
            assert tree.total == len(whole.encode_ordinary(text))


def test_tokenizer_encoder_equals_the_tokenizer(ranks, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json")
    tokenizer, encode, rng = Tokenizer.from_file(path), pieces.tokenizer_encoder(path), random.Random(3)
    letters = "abZ1'.s \n\t\r　\x85\x1c\xa0\x00éß漢😀½²٣!<|>_"
    for part in (pieces.PART_CHARS, 3):
        monkeypatch.setattr(pieces, "PART_CHARS", part)
        named = ["<|endoftext|>", "<|endoftext|> a", "x <|endoftext|> y", " \n<|endoftext|><|endoftext|>.<|endoftext"]
        for text in ["", *named, *("".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(2_000))]:
            assert encode(text) == pieces.packed(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_object_store_schemes_that_spark_uses():
    assert token_records.arrow_uri("s3a://bucket/a") == "s3://bucket/a"
    assert [token_records.arrow_uri(x) for x in ("/a/s3a://", "hdfs://host/a")] == ["/a/s3a://", "hdfs://host/a"]


def test_token_round_trip(docs, ranks):
    encoded = byte_bpe.encoded_documents(docs)
    decoded = encoded.withColumn("text", byte_bpe.decode_ids(encoded["token_ids"], ranks).cast("string"))
    assert Counter((r.doc_id, r.text) for r in decoded.collect()) == Counter((i, t or "") for i, t in made_up_rows())


def test_token_records(docs, tmp_path, ranks):
    tokenizer = os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json")
    files = token_records.write_token_records(docs, str(tmp_path), tokenizer, end_id=2)
    rows = token_records.read_token_records(files, str(tmp_path)).orderBy("start").collect()
    ids = pieces.rank_pieces(ranks)
    end = pieces.packed([2])
    assert [r.doc_id for r in rows] == sorted((i for i, _ in made_up_rows()), key=lambda i: (i is not None, i))
    assert Counter((r.doc_id, bytes(r.token_ids)) for r in rows) == Counter(
        (i, b"".join(ids[p] for p in pieces.PIECE.findall(t or "")) + end) for i, t in made_up_rows())
    place = 0
    for r in rows:
        assert r.start == place
        place += len(r.token_ids) // 4
    # any record can be read by its offset, and damage is noticed
    file = files.where("n_records > 1").first()
    offset = int(np.fromfile(file.offsets, "<u8")[1])
    with open(file.records, "rb") as stream:
        stream.seek(offset)
        token_records.read_record(stream)
        stream.seek(offset + 1)
        with pytest.raises(ValueError, match="damaged"):
            token_records.read_record(stream)


def test_redaction_edits(spark):
    text = "Write to jo.doe@mail.example.org or 10.0.0.1 now"
    frame = spark.createDataFrame([(text,), (None,)], "text string")
    edits = [r[0] for r in frame.select(token_counts.private_data_edits(frame["text"])).collect()]
    assert [[text[e.start:e.stop] for e in row] for row in edits] == [["jo.doe@mail.example.org", "10.0.0.1"], []]


def test_benchmark_items_and_clean_documents(spark, docs):
    rows = made_up_rows()
    items = [(1, rows[82][1]), (2, " ".join(words(rows[100][1])[9:60])), (3, "too short"), (4, None), (5, ""), (6, rows[100][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    shingles = lambda t: {tuple(w[k:k + 5]) for w in [words((t or "").lower())] for k in range(len(w) - 4)}
    expected = {(i, j) for i, text in rows for j, item in items
                if (q := shingles(item)) and 100 * len(q & shingles(text)) >= 80 * len(q)}
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table).collect()} == expected
    dirty = sum(any(q and 100 * len(q & shingles(text)) >= 80 * len(q) for q in (shingles(t) for _, t in items)) for _, text in rows)
    clean = decontamination.clean_documents(docs, table)
    assert clean.columns == docs.columns and clean.count() == len(rows) - dirty
    assert decontamination.clean_documents(docs, table.limit(0)).count() == len(rows)


def test_benchmark_items_of_few_words(spark):
    texts = ["the answer is Forty  two of course", "forty and two", "Forty two", "yes yes", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "forty two"), (2, "yes"), (3, "is forty two of"), (4, " "), (5, None),
                                   (6, "the answer is forty two")], "item_id long, text string")
    got = sorted(tuple(r) for r in decontamination.contained_items(docs, items).collect())
    assert got == [(0, 1, 1, 1), (0, 3, 1, 1), (0, 6, 1, 1), (2, 1, 1, 1), (3, 2, 1, 1)]
    assert {r.doc_id for r in decontamination.clean_documents(docs, items).collect()} == {1, 4, 5}


def test_benchmark_search_in_several_blocks_and_in_repeats(spark, monkeypatch):
    rng = random.Random(3)
    prose = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    long_items = [(i, prose(8_000)) for i in range(10)]
    items = spark.createDataFrame(long_items + [(10, "one line that is said again and again")], "item_id long, text string")
    texts = [prose(50) + " " + long_items[4][1], "one line that is said again and again " * 20_000, prose(900), long_items[7][1][:9_000]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_MINIMA", 5_000)
    got = sorted(tuple(r) for r in decontamination.contained_items(docs, items).collect())
    assert got == [(0, 4, 7996, 7996), (1, 10, 4, 4)]


def test_licence_notices(spark):
    filler = " ".join(f"w{k}" for k in range(70))
    texts = [f"{filler} {notice} {filler}" for _, notice in license_scan.NOTICES] + [filler, None, "", "under the MIT"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    notices = spark.createDataFrame(license_scan.NOTICES, "licence string, notice string")
    got = {(r.doc_id, r.licence) for r in license_scan.licence_notices(docs, notices).collect()}
    assert got == {(k, name) for k, (name, _) in enumerate(license_scan.NOTICES)}


def test_licence_notices_of_few_words(spark):
    filler = " ".join(f"w{k}" for k in range(70))
    texts = [f"{filler}\nAll rights  reserved.", "all rights reserved.", "All rights", "all rights are reserved.",
             f"All rights reserved. {filler} all rights reserved. Released under the MIT License.", "Unlicensed", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    notices = spark.createDataFrame([*license_scan.NOTICES, ("none", "unlicensed"), ("blank", " "), ("null", None)],
                                    "licence string, notice string")
    got = {tuple(r) for r in license_scan.licence_notices(docs, notices).collect()}
    assert got == {(0, "All-Rights-Reserved", 1, 1), (1, "All-Rights-Reserved", 1, 1), (4, "All-Rights-Reserved", 1, 1),
                   (4, "MIT", 1, 1), (5, "none", 1, 1)}


def test_urls(spark):
    urls = ["http://a.Example.org/es/x?q#f", "https://example.org/en/12", "https://example.org/fr/", "http://xcom/de/", "http://www.b.com/de/1",
            "http://b.com/fr", "http://b.com?/fr/", "no scheme.org/", "", None, "x://", "http://org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.RULES).collect()}
    assert got == dict(enumerate([
        ("a.example.org", "/es/x", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/fr/", "org/", "allow"), ("xcom", "/de/", None, "allow"), ("www.b.com", "/de/1", "com/de/", "block"),
        ("b.com", "/fr", None, "allow"), ("b.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("org", "/", "org/", "allow")]))


def test_filter_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(50_000).selectExpr("xxhash64(id) AS key", "id")
    every = {r.id: r.key for r in keys.collect()}
    universe = np.array(list(every.values())).view(np.uint64)
    listed = universe[:2_000]
    cascade = url_filter.FilterCascade(listed, keys.select("key"), first_hashes=2)
    assert len(cascade.levels) > 2
    assert (cascade.holds(universe) == np.isin(universe, listed)).all()


def test_empty_tables(spark, empty, tmp_path, ranks):
    notices = spark.createDataFrame(license_scan.NOTICES, "licence string, notice string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    tokenizer = os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json")
    files = token_records.write_token_records(empty, str(tmp_path), tokenizer, 2)
    for out in (substring_dedup.remove_repeated_passages(empty), near_duplicates.near_duplicate_groups(empty),
                near_duplicates.one_of_each_group(empty), shards.assign_shards(empty), byte_bpe.encoded_documents(empty),
                decontamination.clean_documents(empty, items), license_scan.licence_notices(empty, notices),
                token_records.read_token_records(files, str(tmp_path)),
                url_filter.judge_urls(empty.withColumnRenamed("text", "url"), url_filter.RULES)):
        assert out.count() == 0
