"""English text analysis as array expressions: tokens, possessives, stop words, keywords."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.common import col_of

# A token is a run of letters or digits, possibly joined by inner apostrophes (i'm).
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:['’][\p{L}\p{N}]+)*"

# The English stop words removed by the analyzer.
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their "
    "then there these they this to was will with"
).split()


def analyzed_terms(c, stop_words: Iterable[str] = STOP_WORDS, distinct: bool = False) -> Column:
    """The analyzed terms of a text, in order, as an array.

    Lower-case the text, take the tokens, strip a final ``'s`` (straight or curly), then
    drop stop words.  NULL text gives NULL.  With ``distinct`` each term is kept once
    (order of first occurrence), which lets the stop words go in one hash-based step.
    """
    tokens = F.regexp_extract_all(F.lower(col_of(c)), F.lit(TOKEN_PATTERN), 0)
    stripped = F.transform(tokens, strip_possessive)
    stops = list(stop_words)
    if not stops:
        return F.array_distinct(stripped) if distinct else stripped
    stop_arr = F.array(*[F.lit(w) for w in stops])
    if distinct:
        return F.array_except(stripped, stop_arr)
    return F.filter(stripped, lambda t: ~F.array_contains(stop_arr, t))


def strip_possessive(t: Column) -> Column:
    """Remove a final ``'s`` or ``’s`` (a suffix test, cheaper than a regex per token)."""
    return F.when(t.endswith("'s") | t.endswith("’s"),
                  F.substring(t, F.lit(1), F.length(t) - 2)).otherwise(t)


def keyword(c, ignore_above: int = 256) -> Column:
    """The whole string as a facet value; strings longer than ``ignore_above`` are NULL."""
    x = col_of(c)
    return F.when(F.length(x) <= ignore_above, x)
