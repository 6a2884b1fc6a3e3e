"""Tokenizers and n-grams as array expressions, evaluated in the JVM over whole texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    zip_with,
)

# Contractions without an apostrophe; each is split into two tokens after its third letter.
FUSED_WORDS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

_PLAIN_WORD = "[a-z0-9]+"
_FUSED_WORD_PREFIX = f"(?=(?:{'|'.join(FUSED_WORDS)})(?![a-z0-9]))[a-z]{{3}}"
_SOCIAL_WORD = "[A-Za-z0-9#@_']+"
_WORD_OR_SYMBOL = r"[\p{L}\p{M}\p{N}]+|\P{IsWhite_Space}"


def plain_words(text: Column) -> Column:
    """Lowercase the text and extract ASCII alphanumeric tokens. Null text yields an empty array."""
    return _extract_matches(lower(text), _PLAIN_WORD)


def normalized_tokens(text: Column) -> Column:
    """Tokenize like :func:`plain_words`, also splitting ``FUSED_WORDS``: ``We CANNOT`` yields we, can, not."""
    return _extract_matches(lower(text), f"{_FUSED_WORD_PREFIX}|{_PLAIN_WORD}")


def words_and_symbols(text: Column) -> Column:
    """Tokenize into Unicode words and individual non-whitespace symbols, preserving case."""
    return _extract_matches(text, _WORD_OR_SYMBOL)


def social_tokens(text: Column) -> Column:
    """Extract lowercased ASCII tokens, keeping hashtags, handles and contractions: ``#Flood``, ``@aid``, ``can't``."""
    return transform(_extract_matches(text, _SOCIAL_WORD), lambda token: lower(token))


def ngrams(tokens: Column, n: int) -> Column:
    """Return all sequences of ``n`` consecutive tokens, joined by spaces."""
    if n == 1:
        return tokens
    count = greatest(size(tokens) - (n - 1), lit(0))
    grams = F.slice(tokens, 1, count)
    for start in range(2, n + 1):
        grams = zip_with(
            grams,
            F.slice(tokens, start, count),
            lambda gram, token: concat_ws(" ", gram, token),
        )
    return grams


def ngrams_up_to(tokens: Column, ngram_max: int) -> Column:
    """Return the n-grams of every size from 1 to ``ngram_max`` in one array."""
    return concat(*[ngrams(tokens, n) for n in range(1, ngram_max + 1)])


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)
