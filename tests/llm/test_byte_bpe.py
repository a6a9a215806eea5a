import hashlib
import os
import random

import tiktoken

from idlescope.llm.byte_bpe import SPLIT_PATTERN, digest_by_ranks, encode_by_ranks, rank_encoder, read_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SCHEMA = "text string, doc_id long, ids int, decoded int"
PARTS = ["a", "b", "th", "é", "ß", "中", "語", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "1", "23", "!", "'s", "'ll", "😀",
         "a" * 40, "ing", "ation", "<|endoftext|>"]


def library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


def texts(n):
    pick = random.Random(4)
    return [None, "", " ", *("".join(pick.choices(PARTS, k=pick.randint(0, 30))) for _ in range(n))]


def test_ids_equal_the_library_and_decode_to_the_text():
    encoder, expected = rank_encoder(RANKS), library()
    for text in [t or "" for t in texts(5000)] + ["ab" * 3000, " " * 5000, "x " * 600_000 + "end"]:
        ids = encoder.encode(text)
        assert list(memoryview(ids).cast("I")) == expected.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_neighbours_fit_as_the_merges_leave_them():
    encoder, pick = rank_encoder(RANKS), random.Random(5)
    tokens = [t for t in encoder.ranks if len(set(t)) <= 2] + pick.sample(list(encoder.ranks), 2000)

    def merged(text):
        parts = [bytes([b]) for b in text]
        while True:
            ranks = [encoder.ranks.get(a + b, 10**9) for a, b in zip(parts, parts[1:])]
            if not ranks or min(ranks) == 10**9:
                return parts
            i = ranks.index(min(ranks))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    for _ in range(20_000):
        a, b = pick.choice(tokens), pick.choice(tokens)
        assert encoder.fits(encoder.ranks[a], encoder.ranks[b]) == (merged(a + b) == [a, b]), (a, b)


def test_documents_with_odd_rows(spark):
    rows = [(text, pick) for text, pick in zip(texts(200), [None, 2**60, 7, 7] * 60)] + [("same", 7)] * 3
    frame = spark.createDataFrame([(*row, 1, 2) for row in rows], SCHEMA)
    expected, encoding = [], library()
    for text, doc_id in rows:
        ids = encoding.encode_ordinary(text or "")
        expected.append((doc_id, b"".join(i.to_bytes(4, "little") for i in ids), (text or "").encode()))
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    result = [(row[0], bytes(row[1]), bytes(row[2])) for row in encode_by_ranks(frame, RANKS).collect()]
    assert sorted(result, key=order) == sorted(expected, key=order)
    digests = {tuple(row) for row in digest_by_ranks(frame, RANKS).collect()}
    assert digests == {(i, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()) for i, ids, text in expected}
    assert encode_by_ranks(spark.createDataFrame([], SCHEMA), RANKS).count() == 0
