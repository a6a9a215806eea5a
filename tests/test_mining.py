"""Column-name mining: worked cases, odd text, and a brute-force scanner."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from idlescope.functions.mining import RESERVED_WORDS, column_refs, duckdb_column_refs
from idlescope.operators.columns import mine_column_refs

CASES = [
    ("SELECT id, amount FROM `p.d.t` WHERE status = 'note'", ["amount", "id", "status"]),
    ("SELECT SUM(amount) AS total, region FROM `p.d.t` GROUP BY region -- note",
     ["amount", "region"]),
    ("SELECT * FROM `p.d.t` ", []),
    ("SELECT a.id, label FROM `p.d.t` AS a JOIN `my-p.d.u` AS b ON a.id = b.id",
     ["a", "b", "id", "label"]),
    ("SELECT COUNT(*) FROM p.d.t", []),
    ("SELECT EXTRACT(DATE FROM ts), addr.city /* note */ FROM p.d.t", ["addr", "city", "ts"]),
    ("SELECT SUM(amount) AS amount FROM p.d.t WHERE note = 'it\\'s -- x' AND id > 1e3",
     ["amount", "id", "note"]),
    ("WITH c AS (SELECT id FROM p.d.t) SELECT id FROM c", ["c", "id"]),
    ("SELECT x FROM p.d.t, UNNEST(tags) AS x", ["tags", "x"]),
    ("%%% ???", []),
    ("", []),
    ("select Id, id, ID from t", ["ID", "Id", "id"]),
    ("SELECT größe, f(g(h(x))) FROM t", ["größe", "x"]),
    ("SELECT a FROM t WHERE b IS DISTINCT FROM c", ["a", "b", "c"]),
    ("SELECT 'unterminated, col FROM t", ["col", "unterminated"]),
    ("SELECT a /* never closed", ["a", "closed", "never"]),
    ("SELECT \"dq \\\" x\" AS v, w # trailing\nFROM t", ["w"]),
]


def mine(spark, queries):
    df = spark.createDataFrame([(q,) for q in queries], "query string")
    return [r[0] for r in df.select(column_refs(F.col("query"))).collect()]


def test_worked_cases(spark):
    assert mine(spark, [q for q, _ in CASES]) == [names for _, names in CASES]


def test_null_query_gives_null(spark):
    assert mine(spark, [None]) == [None]


def test_long_inputs_do_not_fail(spark):
    # Made-up pathological texts: a literal with 50,000 escapes, a 200,000
    # character token and an unclosed comment of the same length.
    texts = ["SELECT '" + "\\'" * 50_000 + "' AS v, kept FROM t",
             "SELECT " + "x" * 200_000 + " FROM t",
             "SELECT kept /*" + " y" * 100_000]
    got = mine(spark, texts)
    assert got[0] == ["kept"]
    assert got[1] == ["x" * 200_000]
    assert "kept" in got[2]


def _is_word(ch: str) -> bool:
    return ch == "_" or ch.isalpha() or unicodedata.category(ch) == "Nd"


_SPACE = " \t\n\x0b\f\r"


def _ci(text: str, i: int, word: str) -> bool:
    part = text[i:i + len(word)]
    return len(part) == len(word) and all(
        (a.lower() if a.isascii() else a) == b for a, b in zip(part, word))


def _scan_replace(text: str, match_at) -> str:
    out, i = [], 0
    while i < len(text):
        end = match_at(text, i) if (i == 0 or not _is_word(text[i - 1])) else None
        if end is None:
            out.append(text[i])
            i += 1
        else:
            out.append(" , ")
            i = end
    return "".join(out)


def _skip(text, i, chars):
    while i < len(text) and text[i] in chars:
        i += 1
    return i


def _strip_literals(text: str) -> str:
    out, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        end = None
        if ch in "'\"":
            j = i + 1
            while j < n and text[j] != ch:
                if text[j] == "\\":
                    if j + 1 < n and text[j + 1] != "\n":
                        j += 2
                        continue
                    j = n
                    break
                j += 1
            if j < n:
                end = j + 1
        elif text.startswith("--", i) or ch == "#":
            end = text.find("\n", i)
            end = n if end < 0 else end
        elif text.startswith("/*", i):
            close = text.find("*/", i + 2)
            end = None if close < 0 else close + 2
        if end is None:
            out.append(ch)
            i += 1
        else:
            out.append(" ")
            i = end
    return "".join(out)


def _not_table_from(text, i):
    if _ci(text, i, "extract"):
        j = _skip(text, i + 7, _SPACE)
        if j < len(text) and text[j] == "(":
            j = _skip(text, j + 1, _SPACE)
            k = j
            while k < len(text) and _is_word(text[k]):
                k += 1
            m = _skip(text, k, _SPACE)
            if k > j and m > k and _ci(text, m, "from") and (
                    m + 4 >= len(text) or not _is_word(text[m + 4])):
                return m + 4
    if _ci(text, i, "distinct"):
        j = _skip(text, i + 8, _SPACE)
        if j > i + 8 and _ci(text, j, "from") and (
                j + 4 >= len(text) or not _is_word(text[j + 4])):
            return j + 4
    return None


def _keyword_then_name(keywords, name_ok):
    def match(text, i):
        for word in keywords:
            if _ci(text, i, word):
                j = _skip(text, i + len(word), _SPACE)
                k = j
                while k < len(text) and name_ok(text[k]):
                    k += 1
                if j > i + len(word) and k > j:
                    return k
        return None
    return match


def _function_name(text, i):
    if not _is_word(text[i]):
        return None
    j = i + 1
    while j < len(text) and (_is_word(text[j]) or text[j] == "."):
        j += 1
    j = _skip(text, j, _SPACE)
    return j + 1 if j < len(text) and text[j] == "(" else None


def brute_force_names(query: str) -> list[str]:
    text = _strip_literals(query)
    text = _scan_replace(text, _not_table_from)
    text = _scan_replace(text, _keyword_then_name(("from", "join"),
                                                  lambda c: _is_word(c) or c in "`.*-"))
    text = _scan_replace(text, _keyword_then_name(("as",), lambda c: _is_word(c) or c == "`"))
    text = _scan_replace(text, _function_name)
    names, i = set(), 0
    while i < len(text):
        if _is_word(text[i]):
            j = i
            while j < len(text) and _is_word(text[j]):
                j += 1
            run = text[i:j]
            if (run[0] == "_" or run[0].isalpha()) and run.lower() not in RESERVED_WORDS:
                names.add(run)
            i = j
        else:
            i += 1
    return sorted(names)


def test_brute_force_scanner_agrees_on_worked_cases():
    for query, names in CASES:
        assert brute_force_names(query) == names, query


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_logged_query_matches_brute_force(spark, data_root, scale):
    log = spark.read.parquet(f"{data_root}/{scale}/job_log.parquet")
    mined = mine_column_refs(log).collect()
    assert mined
    bad = [r.query[:80] for r in mined if list(r.column_names) != brute_force_names(r.query)]
    assert not bad, bad[:3]


def test_duckdb_form_agrees(spark, duck001):
    df = spark.createDataFrame([(q,) for q, _ in CASES], "query string")
    duck001.register("cases", df.toPandas())
    got = [list(r[0]) for r in duck001.execute(
        f"SELECT {duckdb_column_refs('query')} FROM cases").fetchall()]
    assert got == [names for _, names in CASES]
