"""Operators on small tables with odd rows, against plain versions of what they compute."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import log, log10

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from idlescope.llm.encoding import TextEncoder, tokenizer_path
from idlescope.llm.lattice_lm import PieceLattice, score_documents
from idlescope.llm.packing import best_two_fit, pack_documents
from idlescope.llm.simhash import fingerprint_links, near_duplicates
from idlescope.llm.suffix_arrays import shares_prefix, suffix_array
from idlescope.llm.suffix_dedup import _distinct, remove_repeats
from idlescope.llm.token_counts import count_tokens, squeeze_white_space
from idlescope.llm.toxicity import toxicity_scores
from idlescope.llm.tree_bpe import encode_and_decode
from idlescope.llm.winnowing import fingerprint_edits, winnow
from idlescope.session import new_work_dir

WORDS, BYTES, PIECES = (tokenizer_path(n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
PASSAGE = "A passage of well over fifty bytes that several of these documents share, word for word. "
# Made-up texts: null, empty, blank, copies, a shared passage, a long one, one without spaces, special strings.
TEXTS = [None, "", " \n\t", "Short text.", "short  TEXT.", PASSAGE * 2 + "One.", "Two: " + PASSAGE, PASSAGE * 2 + "One.",
         "mañana çà 日本語 \x1c x<|endoftext|>y  'S it's", "ab" * 3000, " ".join(f"w{i * i % 97}" for i in range(4000))]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(10 * i, t, "x", 1.5) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, chunk string, score double").repartition(3)


def texts():
    return {10 * i: t or "" for i, t in enumerate(TEXTS)}


def by_id(found):
    return {row["doc_id"]: row for row in found.collect()}


def test_encoder_equals_the_library_on_random_texts():
    parts = ["a", "B.", "'s", " ", "  ", "\n", "\x1c", "\x85", " ", "é", "é", "İ", "Σ", "12", "!", "<|endoftext|>", "日本", "🙂", "x_y"]
    chooser = random.Random(5)
    odd = ["".join(chooser.choices(parts, k=chooser.randrange(25))) for _ in range(3000)]
    for path in (WORDS, BYTES):
        encoder = TextEncoder(path)
        assert [encoder.encode(t) for t in odd] == encoder.encode_whole(odd)


def test_token_counts_use_and_extend_the_cache(spark, documents):
    cache = new_work_dir(spark, "counts")
    library = Tokenizer.from_file(WORDS)
    for _ in range(2):
        found = by_id(count_tokens(documents, WORDS, cache, max_tokens=100, normalise=squeeze_white_space))
        for doc_id, text in texts().items():
            n = len(library.encode(text, add_special_tokens=False).ids)
            assert (found[doc_id]["n_bytes"], found[doc_id]["n_tokens"], found[doc_id]["over_limit"]) == (len(text.encode()), n, n > 100)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count()


def test_tree_encoding_equals_whole_encoding(documents):
    library, found = Tokenizer.from_file(BYTES), by_id(encode_and_decode(documents, BYTES, longest_part=50))
    for doc_id, text in texts().items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (found[doc_id]["n_tokens"], found[doc_id]["ids_sha256"], found[doc_id]["decoded_sha256"]) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_packing_loses_nothing_and_fills_sequences(documents):
    library, rows = Tokenizer.from_file(WORDS), pack_documents(documents, WORDS, capacity=64).collect()
    bins = {}
    for row in rows:
        bins.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in bins.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    for doc_id, text in texts().items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        own = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == doc_id)
        assert own == [(i, s, len(ids[s:s + 64]), zlib.crc32(np.array(ids[s:s + 64], "<u4").tobytes())) for i, s in enumerate(range(0, len(ids), 64))]
    # The smallest piece of a greedily filled bin makes room for two that fill it.
    assert sorted(map(sorted, best_two_fit([6, 3, 2, 2], 10))) == [[0, 2, 3], [1]]


def test_near_duplicates_match_all_pairs(documents):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    expected = {i: plain(t) for i, t in texts().items()}
    group = {i: i for i in expected}
    for _ in expected:
        group = {i: min(group[j] for j in expected if (expected[i] ^ expected[j]).bit_count() <= 3) for i in expected}
    found = by_id(near_duplicates(documents))
    assert {i: (int(r["fingerprint"], 16), r["component_id"]) for i, r in found.items()} == {i: (expected[i], group[i]) for i in expected}


def test_fingerprint_links_are_whole_however_rows_are_packed(spark):
    chooser = random.Random(9)
    values = [chooser.getrandbits(63) for _ in range(60)]
    values += [v ^ 1 << chooser.randrange(63) ^ 1 << chooser.randrange(63) for v in values]
    table = spark.createDataFrame([(v,) for v in set(values)], "fingerprint long")
    few, many = (fingerprint_links(table, 3, **sizes) for sizes in ({}, {"per_bucket": 1, "per_row": 7}))
    near = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    for links in (few, many):
        found = {tuple(sorted(r)) for r in links.collect()}
        assert found == near  # groups here are pairs, so that no link can be spared


def test_suffix_array_orders_by_prefix():
    random_numbers = np.random.default_rng(0)
    for _ in range(300):
        text = np.append(random_numbers.integers(1, random_numbers.integers(2, 5), random_numbers.integers(0, 60)), 0).astype(np.uint16)
        order = suffix_array(text, 5, 6)
        assert sorted(order) == list(range(len(text)))
        assert [tuple(text[i:i + 6]) for i in order] == sorted(tuple(text[i:i + 6]) for i in range(len(text)))
        long = order[order + 6 <= len(text)]
        shared = shares_prefix(text, long, 6)
        assert all(shared[b] == (tuple(text[a:a + 6]) == tuple(text[b:b + 6])) for a, b in zip(long, long[1:], strict=False))


def check_repeats(rows, documents):
    found, seen = by_id(rows), set()
    for doc_id, text in sorted(documents.items()):
        data, own = text.encode(), set()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            own.add(data[i:i + 50])
            if data[i:i + 50] in seen:
                gone[i:i + 50] = b"\1" * 50
        seen |= own
        row = found[doc_id]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert bytes(row["kept"]) == bytes(b for b, g in zip(data, gone, strict=True) if not g)


@pytest.mark.parametrize("pieces_per_anchor", [0, 50_000])
def test_repeats_match_a_set_of_passages(documents, pieces_per_anchor):
    check_repeats(remove_repeats(documents, bytes_per_chunk=3000, pieces_per_anchor=pieces_per_anchor), texts())


def test_repeats_around_a_phrase_of_every_document(spark):
    draw = random.Random(5)
    sides = ["".join(draw.choices("abcdef ", k=45)) for _ in range(12)]
    written = {i: draw.choice(sides) + " all of them say this one phrase " + draw.choice(sides) + str(i) for i in range(300)}
    rows = spark.createDataFrame(list(written.items()), "doc_id long, text string")
    for pieces_per_anchor in (20, 50_000):
        check_repeats(remove_repeats(rows, bytes_per_chunk=4000, pieces_per_anchor=pieces_per_anchor), written)


def test_pieces_with_one_hash_are_told_apart_by_their_bytes():
    data = np.frombuffer(b"abcabdabcab", np.uint8)
    at, number = _distinct(np.array([7, 7, 7, 7], np.uint64), data, np.array([0, 3, 6, 9]), np.array([3, 3, 3, 2]))
    assert at.tolist() == [0, 1, 3] and number.tolist() == [0, 1, 0, 2]


def test_base_score_and_lattice_prefer_seen_words(documents):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) + [None] for i, t in texts().items()}
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    counts = Counter(w for i in words if not out[i] for w in words[i])
    total = sum(counts.values())
    library, pieces = SentencePieceProcessor(model_file=PIECES), Counter()
    for word in filter(None, counts):
        for piece in library.encode(word):
            pieces[piece] += counts[word]
    lattice = PieceLattice(PIECES, pieces)
    for doc_id, row in by_id(score_documents(documents, PIECES)).items():
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[doc_id])
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            out[doc_id], len(words[doc_id]), sum(counts[w] > 0 for w in words[doc_id]), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
        natural = sum(lattice.log_probability(w.encode()) if w else 0 for w in words[doc_id])
        kinds = sum(log10(((total - counts[None] if w else counts[None]) + 1) / (total + 2)) for w in words[doc_id])
        assert row["lattice_score"] == pytest.approx(natural / log(10) + kinds)


def test_winnowing_keeps_the_match_guarantee_and_edits(documents):
    shared = "".join(random.Random(1).choices("abcdefgh ", k=30))
    a, b = winnow("x" * 40 + shared, 10, 21)[0], winnow(shared + "yz" * 30, 10, 21)[0]
    assert set(a) & set(b)
    assert winnow("aaaaaaaa", 2, 3)[1].tolist() == [2, 3, 4, 5, 6]  # equal hashes: the rightmost of each window
    found, order = by_id(fingerprint_edits(documents, ranges=4)), sorted(texts().items(), reverse=True)
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (found[doc_id]["n_chars"], found[doc_id]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[doc_id]["near_next"] <= 1
    assert found[50]["fingerprint"] == found[70]["fingerprint"]


def test_winnowing_with_null_large_and_repeated_ids(spark):
    # Made-up rows; the ids differ only in digits that a floating-point number loses.
    rows = [(2**60 + i, f"text {i} " * 9) for i in range(6)] + [(2**60 + 3, "same id " * 9), (None, "no id"), (None, None)]
    for ranges in (1, 3, 50):
        order = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1] or ""))
        expected = []
        for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
            half = len(text or "") // 2
            edited = (text or "")[:len(text or "") - half] + (following or "")[:half]
            expected.append((doc_id, hashlib.sha256(edited.encode()).hexdigest()))
        found = fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), ranges=ranges).collect()
        assert Counter((row["doc_id"], row["edited_sha256"]) for row in found) == Counter(expected)


def test_winnowing_finds_the_unchanged_half_of_short_texts(spark):
    chooser = random.Random(2)
    # Made-up texts of every length up to 300, each followed by one that is a character shorter.
    rows = [(n, "".join(chooser.choices("abcdefghijklmnopqrstuvwxyz ", k=n))) for n in range(1, 301)]
    found = by_id(fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [n for n, row in found.items() if not row["near_edited"]] == []
    # Copies that lack the last character are alike at every length, also where runs or windows change.
    copies = [(2 * n + i, rows[299][1][:n - 1 + i]) for n in range(9, 301) for i in (0, 1)]
    found = by_id(fingerprint_edits(spark.createDataFrame(copies, "doc_id long, text string")))
    assert min(found[2 * n + 1]["near_next"] for n in range(9, 301)) > 0.5


def test_toxicity_finds_held_out_documents(spark):
    chooser = random.Random(3)
    # Made-up documents: every fifth one holds an invented insult with one of several endings.
    rows = [(i, " ".join(chooser.choices(["lorem", "ipsum", "dolor", "sit", "amet"], k=40)) + (f" grumblok{i % 7}!" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity_scores(labelled, labelled.select("doc_id", "toxic")).collect()
    assert len(found) == 600 and all(r["predicted"] == (r["doc_id"] % 5 == 0) for r in found if r["held_out"])
    unlabelled = toxicity_scores(labelled, labelled.select("doc_id", "toxic").where("false")).collect()
    assert {r["predicted"] for r in unlabelled} == {0}


def test_empty_tables_give_no_rows(spark, documents):
    none = documents.where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (count_tokens(none, WORDS, new_work_dir(spark, "counts")), encode_and_decode(none, BYTES), pack_documents(none, WORDS),
                  near_duplicates(none), remove_repeats(none), score_documents(none, PIECES), fingerprint_edits(none), toxicity_scores(none, labels)):
        assert found.count() == 0
