"""Tokenization and dictionary-based lemmatization."""

import json
from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from aidlens.functions.text import normalized_tokens, words_and_symbols
from aidlens.operators.joins import skew_aware_join
from aidlens.operators.partitioning import with_row_key
from aidlens.workspace import materialize

INLINE_ENTRY_LIMIT = 50_000


class Tokenizer(StrEnum):
    """Built-in tokenization strategies."""

    NORMALIZED = "normalized"
    KEEP_PUNCTUATION = "keep_punctuation"


class Lemmatizer:
    """Replaces each token matching a dictionary ``form`` with its shortest ``lemma``, non-recursively.

    A dictionary of up to ``inline_limit`` entries is inlined in the query as a hash table to avoid
    a shuffle. A larger one is joined to the tokens. Both strategies accept the same inputs and return the same rows.
    """

    def __init__(self, dictionary: DataFrame, inline_limit: int = INLINE_ENTRY_LIMIT):
        self.dictionary = dictionary.select("form", "lemma").dropna()
        entries = (
            self.dictionary.withColumn("hash", F.hash("form"))
            .limit(inline_limit + 1)
            .collect()
        )
        self._buckets = (
            _build_hash_table(entries) if len(entries) <= inline_limit else None
        )

    def tokenize(
        self,
        df: DataFrame,
        text_col: str,
        tokenizer: Tokenizer | Callable[[Column], Column] = Tokenizer.NORMALIZED,
    ) -> DataFrame:
        """Replace ``text_col`` with ``tokens``, an ordered array of lemmas. The built-in tokenizers lowercase them.

        ``tokenizer`` may also be a function from text to a token array. It receives null text as an empty string.
        """
        if callable(tokenizer):
            tokens = array_compact(tokenizer(coalesce(text_col, lit(""))))
            return self.apply(
                df.withColumn("tokens", coalesce(tokens, array())).drop(text_col)
            )
        if tokenizer == Tokenizer.NORMALIZED:
            return self.apply(
                df.withColumn("tokens", normalized_tokens(col(text_col))).drop(text_col)
            )
        cased_df = self.apply(
            df.withColumn("tokens", words_and_symbols(col(text_col))).drop(text_col)
        )
        return cased_df.withColumn(
            "tokens", transform("tokens", lambda token: lower(token))
        )

    def apply(
        self, df: DataFrame, tokens_col: str = "tokens", output_col: str = "tokens"
    ) -> DataFrame:
        """Lemmatize the array column ``tokens_col`` into ``output_col``."""
        if df.isStreaming:
            raise ValueError(
                "Texts are joined to tables here; hand a stream over batch by batch, with foreachBatch"
            )
        if self._buckets is None:
            return self._apply_by_join(df, tokens_col, output_col)
        hash_table = from_json(
            lit(json.dumps(self._buckets)), "array<map<string, string>>"
        )

        def lemmatize(token: Column) -> Column:
            bucket = get(hash_table, pmod(F.hash(token), len(self._buckets)))
            return coalesce(try_element_at(bucket, token), token)

        return df.withColumn(output_col, transform(tokens_col, lemmatize))

    def _apply_by_join(
        self, df: DataFrame, tokens_col: str, output_col: str
    ) -> DataFrame:
        shortest_lemma = F.min(struct(length("lemma"), "lemma"))["lemma"]
        lemmas = materialize(
            self.dictionary.groupBy("form").agg(shortest_lemma.alias("lemma"))
        )
        keyed = with_row_key(df, "_row")
        forms = keyed.select("_row", posexplode(tokens_col).alias("place", "form"))
        indexed_token = struct("place", coalesce("lemma", "form").alias("token"))
        lemmas_by_row = (
            skew_aware_join(forms, lemmas, ["form"], "left")
            .groupBy("_row")
            .agg(sort_array(collect_list(indexed_token))["token"].alias("_lemmas"))
        )
        joined = keyed.join(lemmas_by_row, "_row", "left")
        return joined.withColumn(output_col, coalesce("_lemmas", tokens_col)).drop(
            "_row", "_lemmas"
        )


def _build_hash_table(entries: list[tuple[str, str, int]]) -> list[dict[str, str]]:
    """Bucket the forms by hash into many small maps, because a Spark map lookup is a linear scan."""
    buckets: list[dict[str, str]] = [{} for _ in range(len(entries) // 2 + 1)]
    for form, lemma, form_hash in sorted(
        entries, key=lambda entry: (len(entry[1]), entry[1])
    ):
        buckets[form_hash % len(buckets)].setdefault(form, lemma)
    return buckets
