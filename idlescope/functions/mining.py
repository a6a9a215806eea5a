"""Column names mentioned by a logged query, by a fixed lexical rule.

The audit needs the column names a SQL text mentions, for millions of log
rows, without ever failing on bad text. A full SQL parser per row would be
slow and dialect-bound, so the names are mined with five regular-expression
removals followed by one extraction, all evaluated inside the JVM:

1. string literals (single or double quotes, backslash escapes) and comments
   (``--`` or ``#`` to line end, ``/* ... */``);
2. ``EXTRACT(word FROM`` and ``DISTINCT FROM``, which are not table clauses;
3. ``FROM`` or ``JOIN`` with the table name after it;
4. ``AS`` with the alias after it;
5. a possibly dotted word directly before ``(``: a function name.

What is left yields every maximal run of letters (any script), digits and
``_`` that starts with a letter or ``_``; reserved words are dropped in any
case, and the names come back distinct, in code-point order.

Consequences worth knowing: ``SELECT *`` names nothing, table aliases and CTE
names come out as names, and nothing is resolved against a schema.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reserved words that are never column names, compared in lower case.
RESERVED_WORDS = (
    "select distinct from where group by order having limit join left right "
    "inner outer full cross on using and or not in is null as asc desc case "
    "when then else end union all with between like true false interval over "
    "partition"
).split()

# Word characters: letters of any script, decimal digits and "_"; the ASCII
# ranges come first only so common characters are tested fastest.
_WORD = r"a-zA-Z0-9_\p{L}\p{Nd}"
_NOT_AFTER_WORD = rf"(?<![{_WORD}])"
_NOT_BEFORE_WORD = rf"(?![{_WORD}])"

# Possessive quantifiers keep long literals and tokens linear and off the
# stack; the look-behind stops a match from starting inside a word; the
# leading look-ahead on the first character lets the engine skip most
# positions without trying the alternatives.
REMOVALS = (
    ("literals_and_comments",
     r"(?d)(?=['\"#/-])(?:'[^'\\]*+(?:\\[\s\S][^'\\]*+)*+'"
     r"|" r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"'
     r"|--[^\n]*|#[^\n]*|/\*[\s\S]*?\*/)",
     " "),
    ("from_not_a_table",
     rf"(?i)(?=[ed]){_NOT_AFTER_WORD}(?:extract\s*+\(\s*+[{_WORD}]++\s++from"
     rf"|distinct\s++from){_NOT_BEFORE_WORD}",
     " , "),
    ("table_after_from_or_join",
     rf"(?i)(?=[fj]){_NOT_AFTER_WORD}(?:from|join)\s++[`{_WORD}.*-]++",
     " , "),
    ("alias_after_as",
     rf"(?i)(?=a){_NOT_AFTER_WORD}as\s++[`{_WORD}]++",
     " , "),
    ("function_name",
     rf"{_NOT_AFTER_WORD}[{_WORD}][{_WORD}.]*+\s*+\(",
     " , "),
)

NAME = rf"[a-zA-Z_\p{{L}}][{_WORD}]*+"
NAME_PATTERN = _NOT_AFTER_WORD + NAME


def strip_literals_and_comments(query: Column) -> Column:
    """Apply the first removal."""
    _, pattern, replacement = REMOVALS[0]
    return F.regexp_replace(query, pattern, replacement)


def strip_table_text(text: Column) -> Column:
    """Apply the other removals in order, to text without literals and comments."""
    for _, pattern, replacement in REMOVALS[1:]:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def strip_non_column_text(query: Column) -> Column:
    """Apply the five removals in order."""
    return strip_table_text(strip_literals_and_comments(query))


def column_refs(query: Column) -> Column:
    """Distinct column names a query mentions, sorted; null for a null query."""
    words = F.regexp_extract_all(strip_non_column_text(query), F.lit(NAME_PATTERN), 0)
    reserved = F.array(*[F.lit(w) for w in RESERVED_WORDS])
    names = F.filter(words, lambda w: ~F.array_contains(reserved, F.lower(w)))
    return F.array_sort(F.array_distinct(names))


def duckdb_column_refs(expr: str) -> str:
    """The same rule as a DuckDB SQL expression over ``expr``.

    Used by the tests and the reference SQL of the mining queries. DuckDB's
    regular expressions have no look-behind, so the word-start condition is
    written as a consumed leading character that is put back.
    """
    w = r"\pL\p{Nd}_"
    steps = [
        (r"'[^'\\]*(?:\\.[^'\\]*)*'|" + r'"[^"\\]*(?:\\.[^"\\]*)*"'
         + r"|--[^\n]*|#[^\n]*|/\*[\s\S]*?\*/", " "),
        (rf"(?i)(^|[^{w}])(?:extract\s*\(\s*[{w}]+\s+from|distinct\s+from)($|[^{w}])",
         r"\1 , \2"),
        (rf"(?i)(^|[^{w}])(?:from|join)\s+[`{w}.*-]+", r"\1 , "),
        (rf"(?i)(^|[^{w}])as\s+[`{w}]+", r"\1 , "),
        (rf"[{w}.]+\s*\(", " , "),
    ]
    text = expr
    for pattern, replacement in steps:
        text = f"regexp_replace({text}, '{_sql_quote(pattern)}', '{replacement}', 'g')"
    reserved = ", ".join(f"'{word}'" for word in RESERVED_WORDS)
    return (
        f"list_sort(list_distinct(list_filter(regexp_extract_all({text}, '[{w}]+'), "
        f"lambda x: regexp_matches(x, '^[\\pL_]') AND lower(x) NOT IN ({reserved}))))"
    )


def _sql_quote(text: str) -> str:
    return text.replace("'", "''")
