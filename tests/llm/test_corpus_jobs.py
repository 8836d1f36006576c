"""The corpus jobs against brute-force versions on small rows, odd ones included."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm import (bpe, context_tree, line_dedup, minhash, packing, quality_rules, secret_scan, simhash,
                           suffix_dedup, token_counts)

PASSAGE = " ".join(f"Sentence number {w} stands in this long passage here." for w in ("one", "two", "three", "four", "five", "six", "seven"))
#: Texts made up for these tests: null, empty, blank, repeated, very long, and with odd characters.
TEXTS = [None, "", "  \n\t ", "Hello world", "Hello world", "a" * 5000, "word " * 3000, "İstanbul's 3.14 naïve  café\n\n🙂🙂 <|endoftext|> x",
         "The cat sat. " + PASSAGE + " The end.", "Another start " + PASSAGE + " Other end.", "x" * 399, "tail " + "abc" * 200]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids with gaps, a null id, a repeated row, and extra columns whose names clash with those of the jobs."""
    rows = [(3 * i if i != 4 else 9, t, "mine", 7) for i, t in enumerate(TEXTS)] + [(None, "no id at all", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, removed string, n_tokens int")


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.tokenizer_file()


def by_text(df, *columns):
    return {r["text"] or "": tuple(r[c] for c in columns) for r in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_tokens_match_the_tokenizer_library(docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    ids = by_text(bpe.encode_texts(docs, tokenizer), "ids")
    counts = by_text(token_counts.count_tokens(docs, tokenizer), "n_tokens", "n_bytes", "over_limit")
    digests = by_text(bpe.round_trip_digests(docs, tokenizer), "decoded_sha256")
    for text in {t or "" for t in TEXTS}:
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids[text] == (expected,)
        assert counts[text] == (len(expected), len(text.encode()), len(expected) > 512)
        assert digests[text] == (hashlib.sha256(text.encode()).hexdigest(),)


def test_every_token_encodes_to_itself(tokenizer):
    words = bpe.vocabulary(open(tokenizer, encoding="utf-8").read())
    library = Tokenizer.from_file(tokenizer)
    draw = random.Random(1)
    for _ in range(2000):
        text = "".join(draw.choice("aaabcdefgh  123'.,-\n") for _ in range(draw.randrange(30)))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_loses_no_token_and_overfills_no_sequence(docs, tokenizer):
    pieces = packing.pack_documents(docs, tokenizer, 64).collect()
    library = Tokenizer.from_file(tokenizer)
    assert sum(p["length"] for p in pieces) == sum(len(library.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_long_documents_are_packed_in_more_groups(docs, tokenizer, monkeypatch):
    assert packing.number_of_groups(docs) == 1
    monkeypatch.setattr(packing, "GROUP_BYTES", 2000)
    size = sum(len((r["text"] or "").encode()) for r in docs.collect())
    assert packing.number_of_groups(docs) == -(-size // 2000)
    assert len({p["sequence_id"] >> 32 for p in packing.pack_documents(docs, tokenizer, 64).collect()}) > 1


def test_fingerprints_link_within_two_bits(spark, docs):
    draw = random.Random(2)
    centre = [draw.getrandbits(63) for _ in range(40)]
    values = sorted({c ^ sum(1 << b for b in draw.sample(range(63), draw.randrange(4))) for c in centre for _ in range(8)})
    found = {(r["a"], r["b"]) for r in simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()}
    assert found == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}
    groups = simhash.near_duplicate_groups(docs)
    assert groups.count() == len(TEXTS) + 1
    assert {r["component_id"] for r in groups.where("fingerprint = 0").collect()} == {0}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.where("text = 'Hello world'").count() == 1


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{w}{i}" for i in range(40)) for w in ("sun", "moon", "star", "rain")]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[3]), (9, texts[2]), (7, texts[2])]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted(zip(texts, (None, None, 7, 7)))


def test_components_of_random_links(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(500, 560)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r["node"]: r["root"] for r in simhash.components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert all(found.get(n, n) == r for n, r in root.items())
    assert simhash.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passage_goes_and_the_first_stays(docs):
    done = by_text(line_dedup.remove_repeats(docs).withColumnRenamed("text", "kept").join(docs.select("doc_id", "text"), "doc_id"), "kept", "removed")
    first, second = (done[TEXTS[i]] for i in (8, 9))
    assert first == (TEXTS[8], [])
    assert "two stands" not in second[0] and second[0].startswith("Another start") and second[0].endswith("Other end.")
    assert "".join(TEXTS[9][s["start"]:s["end"]] for s in second[1]) in TEXTS[9]
    assert done["Hello world"] == ("Hello world", [])


def test_repeated_lines_go_whatever_their_length(spark):
    rows = [(1, "One of a kind.\nAll rights reserved.\n  Menu\nThe cat sat. It slept."), (2, "Another text\n\nall rights  reserved.\n    indented here\nMenu"),
            (3, "The cat sat. Then it left.\nYes. No. Perhaps."), (4, "Yes. No. Perhaps.\nMenu\nlast"), (5, "twice here\nunique\ntwice here")]
    done = {r["doc_id"]: r for r in line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r["text"] for i, r in done.items()} == {
        1: rows[0][1], 2: "Another text\n\n    indented here\n", 3: rows[2][1], 4: "last", 5: "twice here\nunique\n"}
    assert [(s["start"], s["end"]) for s in done[4]["removed"]] == [(0, 23)]


@pytest.mark.parametrize("shard_bytes", [0, 500_000])
def test_long_repeats_match_brute_force(docs, shard_bytes, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    draw = random.Random(5)
    made_up = [["".join(draw.choices("abcd ", k=draw.randrange(90))) + PASSAGE[draw.randrange(200):][:draw.randrange(40, 200)]
                + "".join(draw.choices("abcd ", k=draw.randrange(90)))] for _ in range(60)]
    docs = docs.select("text").union(docs.sparkSession.createDataFrame(made_up, "text string"))
    texts = [(r["text"] or "").encode() for r in docs.collect()]
    length = 60
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        expected[bytes(c for c, g in zip(t, gone) if not g)] += 1
    assert Counter(bytes(r["kept"]) for r in suffix_dedup.remove_repeated_strings(docs, length).collect()) == expected


def test_suffix_array_sorts_suffixes():
    draw = random.Random(4)
    for _ in range(200):
        text = [draw.randrange(1, 4) for _ in range(draw.randrange(1, 50))] + [0]
        assert suffix_dedup.suffix_array(text, 4) == sorted(range(len(text)), key=lambda i: text[i:])


def test_weak_secrets_need_their_complement(spark):
    # Credentials made up for this test.
    random_looking = "Zx9Qw8Er7Ty6Ui5Op4As3"
    rows = [(1, f"user: alice then {random_looking} later"), (2, f"only {random_looking} here"), (3, "password = hunter22 and token=abc"),
            (4, f"user: bob {'filler ' * 60}{random_looking}"), (5, "AKIA" + "Q" * 16), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["s"] for r in secret_scan.scan_secrets(docs).select("doc_id", secret_scan.spelled_spans().alias("s")).collect()}
    assert found[1] == "account:0:11,random:17:38"
    assert found[2] == found[4] == found[None] == ""
    assert found[3] == "assign:0:19" and found[5] == "access:0:20"
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[1] == "[secret] then [secret] later" and clean[None] is None and clean[2] == rows[1][1]


def test_scope_is_measured_between_parts(spark):
    # Address and credential made up for this test.
    address, random_looking = "https://files.example/" + "signed/" * 90, "Zx9Qw8Er7Ty6Ui5Op4As3"
    rows = [(1, f"{address} {random_looking}"), (2, f"{random_looking} {address}"), (3, address + " " * 200 + random_looking),
            (4, address + " " * 201 + random_looking), (5, random_looking + " " * 200 + address), (6, random_looking + " " * 201 + address)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: len(r["spans"]) for r in found.collect()} == {1: 2, 2: 2, 3: 2, 4: 0, 5: 2, 6: 0}


def test_secrets_inside_addresses_are_masked(spark):
    # Addresses and credentials made up for this test.
    key = "Zx9Qw8Er7Ty6Ui5Op4As3"
    rows = [(1, f"send to https://hooks.example/services/{key} now"), (2, f"postgres://app:{key}@db.example/x"),
            (3, "see https://docs.example/Guides/Chapter12/section/Intro"), (4, f"client_id={key}"),
            (5, f"https://files.example/{'dir/' * 300}{key}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs).collect()}
    assert clean == {1: "send to [secret] now", 2: "[secret]", 3: rows[2][1], 4: rows[3][1], 5: "[secret]"}


def strong_spans(text):
    """The spans of the strong kinds, found character by character."""
    found, letters = [], "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    value = set(letters + letters.lower() + "0123456789+/_.=-")

    def run(at, allowed):
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    def assigned(at):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if "".join(chr(ord(c) + 32) if c in letters else c for c in text[at:at + len(name)]) == name:
                end = at + len(name)
                end = run(end + (text[end:end + 1] in ("'", '"')), " ")
                if text[end:end + 1] in (":", "="):
                    start = run(end + 1, " ")
                    start += text[start:start + 1] in ("'", '"')
                    end = run(start, value)
                    return end, end - start
        return at, 0

    def prefixed(prefix, allowed):
        return lambda at: (end := run(at + len(prefix), allowed), end - at) if text.startswith(prefix, at) else (at, 0)

    hexadecimal = prefixed("", "0123456789abcdef")
    for kind, find, least in (("assign", assigned, 6), ("access", prefixed("AKIA", letters + "0123456789"), 20), ("hex", hexadecimal, 24)):
        at = 0
        while at < len(text):
            end, size = find(at)
            if size >= least:
                found.append((at, ["assign", "access", "hex"].index(kind), f"{kind}:{at}:{end}"))
            at = max(end if size and (kind != "access" or size > 4) else at, at + 1)
    return ",".join(s for *_, s in sorted(found))


def test_strong_secrets_match_brute_force(spark):
    """Texts made up for this test, from parts of credentials in random order."""
    draw = random.Random(8)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", ":", "=", " ", "  ", "'", '"', "hunter22", "abc", "AKIA", "Q" * 16, "Q" * 15, "0af3" * 6, "0af3" * 5,
             "\n", "é", "ſecret", "/x.y", "-"]
    rows = [(i, "".join(draw.choices(parts, k=draw.randrange(40)))) for i in range(800)] + [(900, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1)).withColumn("text_key", F.lit("mine"))
    found = {r["doc_id"]: r["base_sha256"] for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {i: hashlib.sha256(strong_spans(t or "").encode()).hexdigest() for i, t in rows}


def test_likeness_follows_common_shingles(spark):
    line = [f"w{i}" for i in range(600)]
    rows = [(share, " ".join(line), " ".join(line[:share] + [f"v{i}" for i in range(600 - share)])) for share in (0, 150, 300, 450, 600)]
    df = spark.createDataFrame(rows, "share int, a string, b string")
    df = minhash.with_fingerprint(minhash.with_fingerprint(df, "a", "fa"), "b", "fb").select("share", minhash.likeness("fa", "fb").alias("near"))
    for r in df.collect():
        common = max(r["share"] - 4, 0) if r["share"] < 600 else 596
        assert abs(r["near"] - common / (2 * 596 - common)) < 0.15


def test_edited_copies_take_from_the_next_document(docs):
    done = {r["edited_sha256"] for r in minhash.compare_with_edits(docs).collect()}
    rows = sorted(docs.where("text <> 'Hello world' OR text IS NULL").collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    for a, b in zip(rows, [*rows[1:], rows[0]]):
        text, after = a["text"] or "", b["text"] or ""
        if {a["doc_id"], b["doc_id"]} & {6, 15}:
            continue  # neighbours of the repeated row
        cut = len(text) // 4
        assert hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest() in done


def test_statistics_and_learned_rules(spark):
    assert quality_rules.text_statistics("a b c a b c\nx\nx\n \n")[:5] == (8, 8, 0, 1, 6)
    for space in "\u00a0\u3000\u0085\u001c":
        assert quality_rules.text_statistics(f"a\n{space}\n{space}\n \n")[3:6] == (1, 0, 3)
    draw = random.Random(5)
    symbols = np.array([draw.random() for _ in range(3000)])
    other = np.array([draw.random() for _ in range(3000)])
    bad = (symbols > 0.8) & (other <= 0.5)
    rules = quality_rules.learn_rules({"symbol_share": symbols[:2000], "mean_word": other[:2000]}, bad[:2000])
    held = np.any([quality_rules.covered(r, {"symbol_share": symbols[2000:], "mean_word": other[2000:]}) for r in rules], axis=0)
    assert (held == bad[2000:]).mean() > 0.97
    assert quality_rules.learn_rules({"mean_word": other}, np.zeros(3000, bool)) == []


def test_base_scores_match_word_frequencies(docs):
    rows = {(r["doc_id"], r["n_tokens"]): r for r in context_tree.score_documents(docs, held_out=lambda i: F.coalesce(i % 2 == 1, F.lit(False))).collect()}
    seen = Counter(w for r in docs.collect() if (r["doc_id"] or 0) % 2 == 0 for w in [*words(r["text"]), "\n"])
    total = sum(seen.values())
    for r in docs.collect():
        tokens = [*words(r["text"]), "\n"]
        found = rows[r["doc_id"], len(tokens)]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens)
        assert found["base_score"] == pytest.approx(base) and found["score"] < 0
        assert found["n_known"] == sum(seen[w] > 0 for w in tokens) and found["train_tokens"] == total


def test_probabilities_of_the_next_byte_add_up_to_one(spark):
    stream = context_tree.stream_of(["the cat sat on the mat", "that hat is at the cat's", "Ünïcode"] * 3)
    keys, _ = context_tree.byte_runs(stream)
    counts = Counter(keys.tolist())
    contexts = sorted({k >> 8 for k in counts})[::9] + [int.from_bytes(b"zqzq"), int.from_bytes(b"tzqz")]
    rows = counts | {c << 8 | byte: counts[c << 8 | byte] for c in contexts for byte in range(256)}
    priced = {r["run"]: r["log_p"] for r in context_tree.price_runs(spark.createDataFrame(list(rows.items()), "run long, n long")).collect()}
    for c in contexts:
        assert sum(10 ** priced[c << 8 | byte] for byte in range(256)) == pytest.approx(1)


def test_word_order_counts(spark):
    """Texts made up for this test; the held-out ones have the same words, once in the usual order."""
    usual = "up we go to a new day in my old car as it is so far off"
    mixed = usual.split()
    random.Random(3).shuffle(mixed)
    rows = [(i, " ".join(usual.split()[i % 5:])) for i in range(40)] + [(100, usual), (101, " ".join(mixed))]
    scored = context_tree.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), held_out=lambda i: i >= 100)
    found = {r["doc_id"]: r for r in scored.collect()}
    assert found[100]["score"] > found[101]["score"] + 5 and found[100]["base_score"] == pytest.approx(found[101]["base_score"])


def test_blocks_of_any_size_give_equal_scores(docs, monkeypatch):
    def scores():
        return sorted((r["n_tokens"], round(r["base_score"], 4), round(r["score"], 2)) for r in context_tree.score_documents(docs).collect())

    whole = scores()
    monkeypatch.setattr(context_tree, "CHUNK_CHARS", 3000)
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 10)
    assert scores() == whole


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], "doc_id long, text string")
    for done in (token_counts.count_tokens(none, tokenizer), packing.pack_documents(none, tokenizer), simhash.near_duplicate_groups(none),
                 line_dedup.remove_repeats(none), suffix_dedup.remove_repeated_strings(none), secret_scan.scan_secrets(none),
                 minhash.compare_with_edits(none), quality_rules.judge_quality(none, []), context_tree.score_documents(none)):
        assert done.count() == 0


def test_pipeline_keeps_columns(spark, data_root):
    import corpus_pipeline
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
        docs = after
