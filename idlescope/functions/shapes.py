"""The shape of a query text: what is left when values, comments, spacing and case don't count.

A text is cut into tokens from left to right, so a quote inside a comment or a
comment mark inside a literal has no effect. Each token is then rewritten on
its own and the tokens are joined again, all inside the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"a-zA-Z0-9_.\p{L}\p{Nd}"
_COMMENT = r"(?:--|#)[^\n]*+|/\*[\s\S]*?(?:\*/|\z)"
# Spaces and comments; a literal; a name in backticks; a word or number; anything else. What isn't closed runs to the end.
_TOKEN = (
    rf"(?:[ \t\r\n]++|{_COMMENT})++"
    r"|'[^'\\]*+(?:\\[\s\S]?+[^'\\]*+)*+(?:'|\z)"
    r'|"[^"\\]*+(?:\\[\s\S]?+[^"\\]*+)*+(?:"|\z)'
    r"|`[^`]*+(?:`|\z)"
    rf"|[{_WORD}]++"
    rf"|[^ \t\r\n'\"`#/{_WORD}-]++"
    r"|[\s\S]"
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rewritten(token: Column) -> Column:
    return (F.when(token.rlike(r"^(?:[ \t\r\n]|--|#|/\*)"), " ")
            .when(token.rlike(r"""^['"\p{Nd}]"""), "?")
            .when(token.startswith("`"), F.regexp_replace(token, r"_[0-9]{8}", ""))
            .otherwise(F.translate(token, _UPPER, _LOWER)))


def query_shape(query: Column) -> Column:
    """The text with ``?`` for each value or list of values, single spaces, and A-Z in lower case.

    Names in backticks keep their case and lose date suffixes.
    """
    tokens = F.regexp_extract_all(query, F.lit(_TOKEN), F.lit(0))
    text = F.array_join(F.transform(tokens, _rewritten), "")
    return F.trim(F.regexp_replace(text, r"\?(?: *+, *+\?)++", "?"))
