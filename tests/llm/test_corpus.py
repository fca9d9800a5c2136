"""Corpus operators against plain versions, round trips and held-out labels, on small made-up rows."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from comorbid.llm import bpe, components, fingerprints, mixing, near_duplicates, pii, quality, repeats, separators, sharding, token_files

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, edits, odd white space, blanks, nulls and one very long text."""
    rng = random.Random(5)
    base = [" ".join(_sentence(rng, 12) for _ in range(8)) for _ in range(12)]
    near = [t.replace(t.split()[40], "changed", 1) for t in base[:4]]
    odd = [None, "", " \n\t", "word", "it's we'll 12 x \U0001F600!", "a" * 30000, " ".join(_sentence(rng, 9) for _ in range(900))]
    return [*base, *near, base[0], base[0], *odd, "\n".join(base[1:3])]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id bigint, text string, `row` string, n_chars bigint").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def _words(text):
    return (text or "").encode().split()


def test_shards_are_exact_and_gapless(documents, empty):
    rows = sharding.shuffle_into_shards(documents, 4, seed=3).collect()
    assert len(rows) == documents.count()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(empty, 4).count() == 0
    sent = np.array(sharding.communication_matrix([5, 0, 9, 3], 4, 1))
    assert sent.sum(axis=1).tolist() == [5, 0, 9, 3] and sorted(sent.sum(axis=0)) == [4, 4, 4, 5]


def test_quality_statistics_match_plain_counts(documents, texts, empty):
    for r in quality.judge(documents).collect():
        text = texts[r.doc_id] or ""
        words = [w.decode() for w in _words(text)]
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = collections.Counter(triples)
        covered = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    assert quality.judge(empty).count() == 0


def test_cleaning_drops_bad_lines_and_bad_documents(spark):
    rng = random.Random(1)
    prose = "\n".join(_sentence(rng, 15) for _ in range(6))
    menu = "\n".join("Home | News | Sport | About | Contact" for _ in range(30))
    rows = [(1, f"Home | News | Sport\n{prose}\nAll rights reserved."), (2, f"{prose}\n{menu}"), (3, "Too short."), (4, None)]
    kept = quality.clean(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(1, prose)]


def _edits(documents, texts):
    return {r.doc_id: r for r in fingerprints.edit_sensitivity(documents).collect()}


def test_fingerprints_and_radius_search(spark, documents, texts, empty):
    rows = _edits(documents, texts)
    assert rows[0].fingerprint == rows[16].fingerprint and rows[18].fingerprint == "0" * 16
    assert rows[1].near_edited > rows[1].near_next
    prints = {r.fingerprint for r in rows.values()}
    assert rows[0].near == sorted(p for p in prints if (int(p, 16) ^ int(rows[0].fingerprint, 16)).bit_count() <= 3)
    assert all(r.near is None for i, r in rows.items() if i)
    assert fingerprints.edit_sensitivity(empty).count() == 0
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(200)]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values[:60]]
    table = spark.createDataFrame([(v - (1 << 63),) for v in values] + [(None,)], "fp bigint")
    got = {(r[0], r[1]) for r in fingerprints.within_radius(table, table, 3).collect()}
    signed = {v - (1 << 63) for v in values}
    assert got == {(a, b) for a in signed for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_near_duplicates_match_all_pairs(documents, texts, empty, monkeypatch):
    prints = [near_duplicates.fingerprint(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4) for i in range(len(texts))]
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 2)  # buckets are divided
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert [got[i] for i in range(len(texts))] == group
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(documents).collect()) == sorted(set(group))
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_bit_sliced_distances():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 2**64, 130, dtype=np.uint64)
    prints[1::2] = prints[::2] ^ (np.uint64(1) << rng.integers(0, 64, 65, dtype=np.uint64))
    exact = np.bitwise_count(prints[:, None] ^ prints[None, :])
    for radius in (0, 1, 4, 7, 30):
        close = near_duplicates.close_matrix(prints, radius)
        if close is None:
            assert (exact <= radius).sum() == len(prints)
        else:
            bits = np.unpackbits(close.view(np.uint8), axis=1, bitorder="little")[:, :130].astype(bool)
            assert (bits == (exact <= radius)).all()


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7), (None, 3), (51, 50)], "a bigint, b bigint")
    got = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 51: 50}


@pytest.mark.parametrize("size", [12, 17])
def test_repeated_passages_match_all_windows(documents, texts, empty, size):
    rows = documents.select("doc_id").collect()
    seen = collections.Counter(tuple(_words(texts[r.doc_id])[i:i + size]) for r in rows for i in range(len(_words(texts[r.doc_id])) - size + 1))
    for r in repeats.remove_repeats(documents, window=size).collect():
        words = _words(texts[r.doc_id])
        covered = {i + k for i in range(len(words) - size + 1) if seen[tuple(words[i:i + size])] > 1 for k in range(size)}
        assert (r.n_words, r.n_removed) == (len(words), len(covered))
        assert r.text == " ".join(w.decode() for i, w in enumerate(words) if i not in covered)
    assert repeats.remove_repeats(empty).count() == 0


def test_windows_are_compared_before_texts_are_cut(documents):
    """The query that cuts the texts reads only places, so the disk never holds both texts and windows."""
    plan = repeats.remove_repeats(documents)._jdf.queryExecution().executedPlan().toString()
    assert "places" in plan and "high" not in plan


def test_automaton_finds_phrases_by_their_numbers(texts):
    codes = repeats.hash_words(_words(texts[0]))[0] % (1 << repeats.CODE_BITS)
    phrases, at = repeats.elected(codes, 20)
    wanted = phrases[at[::5]]
    found = {end + 1 - repeats.PHRASE for end, _ in repeats.compile_phrases(np.unique(wanted)).iter("".join(chr(0x100 + int(c)) for c in codes))}
    assert found == set(np.flatnonzero(np.isin(phrases, wanted)).tolist())


# Names, numbers and keys below are made up for the test.
def test_personal_data_by_format_and_context(spark):
    known = "0123456789abcdef0123456789abcdef"
    rows = [(i, f"Please note the member id: {i}{known} and write to a{i}@mail.example.org or +1 (830) 555-0{i}00") for i in range(8)]
    rows += [(8, "Please note the member id: ZX-44918-Q today"), (9, "In 12345678 stars nothing is hidden"), (10, None), (11, "")]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: [(s.kind, s.by_format) for s in r.spans] for r in pii.find_entities(table).collect()}
    assert sorted(found[0]) == [("email", True), ("phone", True), ("secret", True)]
    assert found[8] == [("secret", False)] and not found[9] and not found[10] and not found[11]
    clean = {r.doc_id: r.text for r in pii.redact(table).collect()}
    assert clean[8] == "Please note the member id: <SECRET> today" and clean[9] == rows[9][1] and clean[10] is None
    assert clean[1] == "Please note the member id: <SECRET> and write to <EMAIL> or <PHONE>"
    assert pii.find_entities(table.where("false")).count() == 0


# The identifiers are made up for the test.
def test_personal_data_spreads_from_context_to_context(spark):
    def ids(kind, numbers):
        return [f"{kind}-{70000 + i}-Q" for i in numbers]

    said = [("the member id:", [f"{i}0123456789abcdef0123456789abcdef" for i in range(9)] + ids("ZX", range(4))),
            ("your reference number", ids("ZX", range(4)) + ids("RN", range(3))),
            ("our old file", ids("RN", range(3)) + ids("OF", range(1))), ("about as many", ids("ST", range(5)) + ids("ZX", range(1)))]
    rows = [(f"Here is {before} {x} again", x) for before, found in said for x in found]
    found = pii.find_entities(spark.createDataFrame(rows, "text string, id string")).where("size(spans) > 0").collect()
    assert {r.id for r in found} == {x for _, known in said[:3] for x in known}


# The identifiers are made up for the test.
def test_personal_data_of_any_shape_after_a_good_pattern(spark):
    known = [f"{i}0123456789abcdef0123456789abcdef" for i in range(9)]
    short = ["K-417", "QXT-RB", "marisol", "4417 229 118", "52"]
    rows = [(f"Note the member id: {x}, then go on", x) for x in [*known, *short]] + [("Note the member id:K-9 now", "K-9")]
    # Ordinary words after a pattern speak against it, however many addresses it introduces.
    rows += [(f"You can write to {x} now", None) for x in ["them", "us", "me", "her", "him", "people"]]
    rows += [(f"You can write to a{i}@mail.example.org now", f"a{i}@mail.example.org") for i in range(6)]
    for r in pii.find_entities(spark.createDataFrame(rows, "text string, id string").withColumn("copy", F.col("text"))).collect():
        assert [r.copy[s.first:s.last] for s in r.spans] == ([r.id] if r.id else [])


def test_mixing_meets_targets_and_labels(spark):
    rng = random.Random(4)
    vocabulary = {"a": ["red", "blue", "green"], "b": ["cat", "dog", "cow"]}
    rows = [(i, " ".join(rng.choice(vocabulary[k]) for _ in range(20)), k) for i, k in enumerate("aaab" * 50)]
    table = spark.createDataFrame(rows, "doc_id int, text string, domain string")
    model = mixing.fit_domains(table.where("doc_id < 100"), ["a", "b"])
    rates = {r.doc_id: r for r in mixing.document_rates(table, model, [0.5, 0.5]).collect()}
    held_out = [max((0, 1), key=lambda k: rates[i].posteriors[k]) == "ab".index(k) for i, _, k in rows[100:]]
    assert np.mean(held_out) > 0.95
    totals = sum(r.rate * r.n_tokens * np.array(r.posteriors) for r in rates.values())
    assert abs(totals[0] / totals.sum() - 0.5) < 1e-3 and min(r.rate for r in rates.values()) >= 0
    mixed = mixing.mix(table, model, [0.5, 0.5], floor=1.0)
    assert mixed.select("doc_id").distinct().count() == len(rows) and mixed.columns == table.columns
    assert mixing.document_rates(table.where("false"), model, [0.5, 0.5]).count() == 0
    assert mixing.fit_domains(table.where("false"), ["a", "b"]).model is None


def test_mixing_takes_given_token_counts(spark):
    table = spark.createDataFrame([(1, "word", 10), (2, "other", 10)], "doc_id int, text string, size int")
    model = mixing.DomainModel(["a"], None)
    assert [r.n_tokens for r in mixing.document_rates(table, model, [1.0], tokens="size").collect()] == [10, 10]
    assert 4 <= mixing.mix(table, model, [1.0], budget=40, tokens="size").count() <= 6


@needs_tokenizers
def test_bpe_equals_the_library(documents, texts, empty):
    import tiktoken

    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.decode(bpe.encode(documents, path), path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
    rng, merger = random.Random(1), bpe.Merger(ranks)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", " ", "1", "!", "é", "ab", "\x00"]
    lines = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    for line, ids in zip(lines, bpe.encode_texts(lines, merger)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(line)
    assert bpe.encode(empty, path).count() == 0


@needs_tokenizers
def test_token_files_round_trip(documents, texts, empty):
    import zlib

    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library, at = Tokenizer.from_file(path), 0
    rows = token_files.read_documents(token_files.write_token_files(documents, path, 2)).collect()
    for r in sorted(rows, key=lambda r: r.start):
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.start)] == sorted([0, *range(len(texts))])
    assert token_files.read_documents(token_files.write_token_files(empty, path, 2)).count() == 0


@pytest.fixture()
def encoder():
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as file:
        return token_files.WordEncoder(file.read())


@needs_tokenizers
def test_words_and_marks_apart_give_the_ids_of_the_text(encoder):
    """Made-up texts of awkward neighbours: marks, accents, white space of all kinds and special tokens."""
    rng = random.Random(2)
    pieces = ["a", "Be", "'s", "'", "7", ",", "(", "|", "<", "_", "\u0301", "\u0338", "\u00c9", "\u2014", "\u03a3", " ", "\n", "\x1c", "\x00",
              "\u00a0", "\u3000", "<|endoftext|>", "<|EndOfText|>"]
    for allowed in (pieces, pieces[:-2]):
        lines = [None, "", *("".join(rng.choices(allowed, k=rng.randint(0, 25))) for _ in range(3000))]
        for line, ids in zip(lines, encoder.encode(lines), strict=True):
            assert ids.tolist() == encoder.tokenizer.encode(line or "", add_special_tokens=False).ids, repr(line)
    assert encoder.encode([]) == []


@needs_tokenizers
def test_frequent_words_are_encoded_once(encoder, monkeypatch):
    """Whatever marks surround them, and also when the cache is full."""
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    sent, plain = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: sent.append(text) or plain(text))
    for i in range(0, 400, 20):
        rare = " ".join("x" + "abcdefghij"[n // 100] + "abcdefghij"[n // 10 % 10] + "abcdefghij"[n % 10] for n in range(i, i + 20))
        encoder.encode([f'{rare} frequent, "frequent" (frequent) frequent/frequent'])
    assert " ".join(sent).count("frequent") == 1 and len(encoder.seen) < 100


@pytest.mark.parametrize("block", [1, 3, 100])
def test_separator_scan_across_blocks(spark, scratch, block):
    np.array([5, 6, 9, 9, 1, 2, 3, 4, 9, 7, 7], "<u2").tofile(f"{scratch}/a.bin")
    np.array([], "<u2").tofile(f"{scratch}/b.bin")
    got = sorted((r.document, r.start, r.n_tokens, r.ended) for r in separators.count_tokens(spark, scratch, 9, 2, block).collect())
    assert got == [(0, 0, 2, True), (1, 3, 0, True), (2, 4, 4, True), (3, 9, 2, False)]


CLASHING = ("kept", "_words", "_terms", "_features", "_spans", "spans", "_places", "_key", "row", "draw", "carried", "copy", "fp", "host")


def test_other_columns_come_back_unchanged(spark, documents):
    """Whatever columns a table has, operators that return its rows leave them alone."""
    table = documents.select("*", *(F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in CLASHING if c != "row"))
    labelled = documents.select("text", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b").alias("domain"))
    model = mixing.fit_domains(labelled, ["a", "b"])
    for run in (quality.clean, near_duplicates.drop_near_duplicates, pii.redact, repeats.remove_repeats, lambda t: mixing.mix(t, model, [1, 1], floor=1.0)):
        result = run(table)
        assert result.columns[:len(table.columns)] == table.columns
        rows = result.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING if c != "row") and {r.row for r in rows} == {"x"}


# The keys are made up for the test.
@pytest.mark.parametrize("known, marked", [(8, 0), (9, 0), (24, 12)])
def test_ordinary_words_are_not_personal_data(spark, known, marked):
    """A pattern marks its other followers only if most of them are known."""
    rows = [(f"Now look at {i:x}{'0123456789abcdef' * 2} here",) for i in range(known)] + [(f"Now look at Fig-{i} here",) for i in range(12)]
    found = pii.find_entities(spark.createDataFrame(rows, "text string")).select(F.explode("spans").alias("s")).where("not s.by_format").count()
    assert found == marked


def test_many_patterns_are_applied_in_parts(spark, monkeypatch):
    rows = [(f"{name} number: {x} and so on",) for name in ("badge", "member", "locker", "ticket")
            for x in [*(f"{i}{'0123456789abcdef' * 2}" for i in range(5)), "K-1", "4417 229 118"]]
    table = spark.createDataFrame(rows, "text string").withColumn("copy", F.col("text"))
    whole = sorted(map(str, pii.find_entities(table).collect()))
    monkeypatch.setattr(pii, "MAX_PATTERNS", 1)
    assert sorted(map(str, pii.find_entities(table).collect())) == whole and str(whole).count("by_format=False") == 8


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _passes(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_formats_match_their_patterns():
    """Random strings of the characters that addresses and numbers are made of."""
    rng = random.Random(11)
    for _ in range(4000):
        text = "".join(rng.choice(["1", "23", "4111 1111 1111 1111", "256", ".", ".", "-", " ", "@", "a", "b.c", "+", "(", ")", "é", "\n", "0" * 9]) for _ in range(rng.randint(1, 25)))
        expected = [(k, *m.span()) for k, p in BASE.items() for m in re.finditer(p, text) if _passes(k, m[0])]
        assert [s for s in pii.formatted(text) if s[0] != pii.SECRET] == expected, text


def test_files_of_lost_tasks_are_ignored(spark, scratch):
    np.array([5, 9, 6, 6, 9], "<u2").tofile(f"{scratch}/whole.bin")
    with open(f"{scratch}/lost.bin", "wb") as file:
        file.write(b"\x05\x00\x09")
    finished = spark.createDataFrame([(f"{scratch}/whole.bin",)], "path string")
    rows = separators.count_tokens(spark, scratch, 9, finished=finished).orderBy("document").collect()
    assert [(r.document, r.n_tokens) for r in rows] == [(0, 1), (1, 2)]


def test_documents_follow_each_other_however_their_ids_lie(spark, documents):
    """Ids that are hashes, negative or null; the last document is followed by the first."""
    table = documents.withColumn("doc_id", F.when(F.col("doc_id") != 3, F.xxhash64("doc_id")))
    expected = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in table.collect()))
    rows = fingerprints.with_next(table).collect()
    assert sorted((r.text, r.next_text) for r in rows) == sorted((a[2], b[2]) for a, b in zip(expected, expected[1:] + expected[:1]))


def test_texts_are_put_in_order_with_one_shuffle(documents):
    rows = fingerprints.with_next(documents)
    rows.collect()
    assert "ReusedExchange [bucket" in rows._jdf.queryExecution().executedPlan().toString()


def test_fingerprints_follow_from_the_text_alone(documents, texts, empty):
    import hashlib

    whole = [t or "" for t in texts]
    order = sorted([*range(len(texts)), 0])
    after = {i: whole[order[(order.index(i) + order.count(i)) % len(order)]] for i in order[2:]}
    rows = fingerprints.edit_sensitivity(documents).collect()
    assert len(rows) == len(order) and fingerprints.edit_sensitivity(empty).count() == 0
    prints = {}
    for r in rows:
        assert prints.setdefault(whole[r.doc_id], r.fingerprint) == r.fingerprint and r.n_chars == len(whole[r.doc_id])
        if r.doc_id:
            half = len(whole[r.doc_id]) // 2
            edited = whole[r.doc_id][:len(whole[r.doc_id]) - half] + after[r.doc_id][:half]
            assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_addresses_of_s3():
    assert [token_files.address(p) for p in ("s3a://b/x", "s3n://b/x", "s3://b/x", "hdfs://h/s3a", "/s3a://")] == [
        "s3://b/x", "s3://b/x", "s3://b/x", "hdfs://h/s3a", "/s3a://"]


@pytest.mark.parametrize("prints", [10, 1 << 24, 1 << 40])
def test_values_near_each_other_agree_on_a_mask(prints):
    rng = random.Random(prints)
    for distance in (0, 3, 4, 30):
        masks = fingerprints.block_masks(distance, prints)
        assert len(masks) <= max(fingerprints.MAX_TABLES, 496)
        for _ in range(200):
            spoiled = sum(1 << b for b in rng.sample(range(64), distance))
            assert any(not spoiled & m for m in masks)
