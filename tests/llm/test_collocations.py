import random
import re
from collections import Counter, defaultdict

from idlescope.llm.collocations import collocations, phrase_counts

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def plain_counts(rows, longest=3):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts


def plain_collocations(rows, min_count, top):
    found = set()
    for lang, f in plain_counts(rows).items():
        n, candidates, scored = sum(c for p, c in f.items() if " " not in p), {p: c for p, c in f.items() if " " in p and c >= min_count}, []
        for phrase, a in candidates.items():
            if any(len(q) > len(phrase) and f" {phrase} " in f" {q} " and 100 * c >= 50 * a for q, c in candidates.items()):
                continue
            words = phrase.split(" ")
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), left, right))
        found |= {(lang, rank, phrase.decode(), -a, left, right, n, -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)}
    return found


def made_up(n, seed=1):
    """Invented texts in which some words like to stand together."""
    pick = random.Random(seed)
    words = ["New York", "new york City", "the", "of the", "a", "É", "é", "x y", "data\tbase", "z", "\x1c", "und so", "weiter", "日本 語"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ". ", "!?", "\n", "\r\n", "\x0b"]
    return [(pick.choice([None, "", " . "]) if i % 20 == 0 else "".join(w for _ in range(pick.randint(1, 40)) for w in (pick.choice(words), pick.choice(ends))),
             pick.choice(["en", "en", "de", None])) for i in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(i % 7, text, lang, "x", 1) for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(4)


def test_counts_equal_those_of_every_phrase(spark):
    rows = made_up(300) + [("again " * 500, "en"), ("hot phrase here " * 400, "en")]
    expected = {(lang, phrase, n) for lang, f in plain_counts(rows).items() for phrase, n in f.items()}
    assert {tuple(row) for row in phrase_counts(frame(spark, rows)).where("phrase <> ''").collect()} == expected


def test_collocations_equal_a_plain_version(spark):
    rows = made_up(400) + [("same text with New York again and again", "en")] * 300
    for min_count, top in ((10, 2000), (3, 20)):
        result = [tuple(row) for row in collocations(frame(spark, rows), min_count=min_count, top=top).collect()]
        assert len(result) == len(set(result)) and set(result) == plain_collocations(rows, min_count, top)


def test_scores_past_64_bits_are_exact(spark):
    from idlescope.llm.collocations import _with_weakest_cut

    a, left, right = 3_000_000_007, 3_000_000_011, 4_000_000_009
    frequent = spark.createDataFrame([("en", "x", left), ("en", "y", right)], "lang string, phrase string, n long")
    candidates = spark.createDataFrame([("en", "x y", ["x", "y"], a)], "lang string, phrase string, words array<string>, a long")
    assert _with_weakest_cut(candidates, frequent).first()["score"] == 10**6 * a * a // (left * right)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
