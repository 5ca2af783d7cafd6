"""String cleaning expressions: trimming, blanks, Unicode folding, recoding, vocabularies."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.common import col_of

# Leading or trailing white space, Unicode separators included.
_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def trim_ws(c) -> Column:
    """Remove outer white space (tabs, newlines and Unicode spaces too)."""
    return F.regexp_replace(col_of(c), _OUTER_SPACE, "")


def blank_to_null(c) -> Column:
    """Trim outer white space and turn the empty result into NULL."""
    t = trim_ws(c)
    return F.when(t != "", t)


def nfc(c) -> Column:
    """Unicode NFC composition, done in the JVM with ICU (bundled with Spark).

    Only strings that hold a combining mark can change, so only those are composed.
    """
    x = col_of(c)
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"),
                               x, F.lit(False))
    return F.when(x.rlike(r"\p{M}"), composed).otherwise(x)


def fold_key(c) -> Column:
    """The comparison form of a label: trimmed, lower-cased (Unicode) and NFC-composed."""
    return nfc(F.lower(trim_ws(c)))


def recode(c, mapping: Mapping[str, object]) -> Column:
    """Map free-text variants to values; keys are compared in ``fold_key`` form.

    Unknown spellings, ``''`` and NULL give NULL.
    """
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), fold_key(c))


def canonical_label(c, vocabulary: Iterable[str], aliases: Mapping[str, str] | None = None,
                    max_distance: int = 2) -> Column:
    """Resolve a misspelt label to the closest vocabulary entry.

    The label is compared in ``fold_key`` form.  An exact alias wins; otherwise the entry
    with the smallest Levenshtein distance (in characters) to the lower-cased entry is
    taken if that distance is at most ``max_distance``, ties going to the entry that
    sorts first.  The vocabulary is a handful of literals, so every row is resolved by
    one expression: no join and no shuffle.
    """
    key = fold_key(c)
    entries = sorted(vocabulary)
    scored = F.array(*[
        F.struct(F.levenshtein(key, F.lit(e.lower())).alias("d"), F.lit(e).alias("e"))
        for e in entries
    ])
    best = F.array_min(scored)
    resolved = F.when(best["d"] <= max_distance, best["e"])
    if aliases:
        alias = recode(key, {k.lower(): v for k, v in aliases.items()})
        resolved = F.coalesce(alias, resolved)
    return F.when(key.isNotNull(), resolved)


def digits_only(c) -> Column:
    """Keep the ASCII digits of a string (NULL stays NULL)."""
    return F.regexp_replace(col_of(c), "[^0-9]", "")


def collapse_runs(c, char: str) -> Column:
    """Replace every run of two or more ``char`` by a single one."""
    return F.regexp_replace(col_of(c), re.escape(char) + "{2,}", char)
