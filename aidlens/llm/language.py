"""Language identification for monolingual and mixed-language documents.

Each language is modelled as a distribution over hashed byte n-grams, which assigns every word a likelihood.
A document is a mixture in which each word is drawn from one language. Expectation-maximisation estimates
the proportions, and a language is selected only if it improves the likelihood by more than a penalty.
A uniform distribution represents all languages not seen in training.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, lit, map_filter, map_values
from pyspark.sql.pandas.types import from_arrow_type

from aidlens.llm.batches import (
    split_batches,
    get_bytes_and_offsets,
    chunk_slices,
    release_memory,
    use_small_batches,
)
from aidlens.llm.corpus import row_key, without
from aidlens.operators.partitioning import repartition_small_input
from aidlens.workspace import materialize

UNDETERMINED = "und"

# The model takes 1 MB per language, so this limit bounds the data collected to the driver and sent to tasks.
MAX_LANGUAGES = 256
_BUCKET_BITS = 18
_BUCKETS = 2**_BUCKET_BITS
_GRAM_BYTES = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_PORTION_BYTES = 2**19
_TOLERANCE = 1e-3
_MIN_LOG_RATIO = -60.0
_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "shares": pa.map_(pa.string(), pa.float64()),
    }
)

# Maps non-letter ASCII bytes to zero, the word delimiter.
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Stores the trained ``languages`` and the log probability of each n-gram bucket per language.

    Each additional language must improve a document's log likelihood by ``penalty`` plus half the
    logarithm of its word count.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty: float = 6.0

    @classmethod
    def fit(cls, training_df: DataFrame) -> "LanguageModel":
        """Fit the model by counting ``text`` n-grams per ``lang``. Rows missing either, or with no words, are ignored."""
        valid_df = repartition_small_input(
            training_df.select(col("lang").cast("string"), "text").dropna()
        )
        partial_counts = valid_df.mapInArrow(
            _count_ngrams, "lang string, bucket long, count long"
        )
        with use_small_batches(training_df.sparkSession):
            counts_df = materialize(
                partial_counts.groupBy("lang", "bucket").agg(
                    F.sum("count").alias("count")
                )
            )
        languages = sorted(
            lang
            for (lang,) in counts_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        _check_language_count(languages)
        table = counts_df.toArrow()
        counts = np.zeros((len(languages), _BUCKETS), np.float32)
        lang_indexes = pc.index_in(table["lang"], pa.array(languages, pa.string()))
        counts[lang_indexes.to_numpy(), table["bucket"].to_numpy()] = table[
            "count"
        ].to_numpy()
        # Witten-Bell smoothing: assume unseen n-grams occur at the rate new ones appeared in training.
        seen = np.count_nonzero(counts, axis=1, keepdims=True).astype(np.float32)
        return cls(
            tuple(languages),
            np.log(
                (counts + seen / _BUCKETS) / (counts.sum(axis=1, keepdims=True) + seen)
            ),
        )

    def identify(self, text: Column) -> Column:
        """Return a struct of the primary ``lang``, its share of the words as ``score``, and per-language ``shares``.

        ``lang`` is a trained language, with ties broken alphabetically. Its score is 0 if the text is
        entirely in an unknown language, which ``shares`` lists as ``und``. If the text is null or has no letters,
        or the model is empty, ``lang`` is ``und`` and the score is 0. Supports streaming DataFrames.
        """
        model = (self.languages, self.log_probabilities, self.penalty)

        @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def identify_languages(texts: pa.Array) -> pa.Array:
            chunks = (
                texts[row_slice].fill_null("")
                for row_slice in chunk_slices(texts, _PORTION_BYTES)
            )
            predictions = pa.array(
                [
                    pred
                    for chunk in chunks
                    for pred in _predict_languages(chunk, *model)
                ],
                _PREDICTION_TYPE,
            )
            release_memory()
            return predictions

        return identify_languages(text)

    def keep(
        self,
        documents: DataFrame,
        wanted: Collection[str] | None = None,
        min_share: float = 0.5,
    ) -> DataFrame:
        """Keep documents with at least ``min_share`` of their words in ``wanted`` (default: all trained languages)."""
        return documents.where(self._is_wanted(wanted, min_share))

    def drop_others(
        self,
        documents: DataFrame,
        wanted: Collection[str] | None = None,
        min_share: float = 0.5,
    ) -> DataFrame:
        """Filter a materialized table with a ``doc_id`` like :meth:`keep`, but classify eagerly in small batches."""
        drop_keys = (
            repartition_small_input(documents)
            .where(~self._is_wanted(wanted, min_share))
            .select(row_key())
        )
        with use_small_batches(documents.sparkSession):
            return without(documents, materialize(drop_keys))

    def _is_wanted(self, wanted: Collection[str] | None, min_share: float) -> Column:
        wanted = list(self.languages if wanted is None else wanted)
        shares = map_filter(
            self.identify(col("text"))["shares"], lambda lang, _: lang.isin(wanted)
        )
        return (
            aggregate(map_values(shares), lit(0.0), lambda acc, x: acc + x) >= min_share
        )


def select_mixture(likelihoods: np.ndarray, penalty: float) -> np.ndarray:
    """Return mixing proportions from a language-by-word likelihood matrix, with 0 for unselected languages.

    Languages are added greedily, in descending order of their proportions in the full mixture, as long as
    each improves the log likelihood by more than ``penalty``.
    """
    ranking = np.argsort(-estimate_proportions(likelihoods), kind="stable")
    best_proportions = [1.0]
    best_log_likelihood = np.log(likelihoods[ranking[0]]).sum()
    for count in range(2, len(ranking) + 1):
        top_likelihoods = likelihoods[ranking[:count]]
        proportions = estimate_proportions(top_likelihoods)
        if (
            log_likelihood := np.log(proportions @ top_likelihoods).sum()
        ) <= best_log_likelihood + penalty:
            break
        best_proportions = proportions
        best_log_likelihood = log_likelihood
    shares = np.zeros(len(ranking))
    shares[ranking[: len(best_proportions)]] = best_proportions
    return shares


def estimate_proportions(likelihoods: np.ndarray) -> np.ndarray:
    """Estimate mixing proportions by running expectation-maximisation from a uniform start until convergence."""
    num_languages, num_words = likelihoods.shape
    proportions = np.full(num_languages, 1 / num_languages)
    while True:
        updated = (
            proportions * (likelihoods @ (1 / (proportions @ likelihoods))) / num_words
        )
        if np.abs(updated - proportions).max() < _TOLERANCE:
            return updated
        proportions = updated


def _predict_languages(
    texts: pa.Array,
    languages: Sequence[str],
    log_probabilities: np.ndarray,
    penalty: float,
) -> Iterator:
    buckets, word_starts, text_bounds = _hash_ngrams(texts)
    lang_scores = [
        np.add.reduceat(log_probs.take(buckets), word_starts)
        for log_probs in log_probabilities
    ]
    uniform_scores = np.diff(word_starts, append=len(buckets)) * -math.log(_BUCKETS)
    # N-grams overlap, so each byte has been counted several times.
    log_likelihoods = np.vstack([*lang_scores, uniform_scores]) / _GRAM_BYTES
    likelihoods = np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), _MIN_LOG_RATIO)
    )
    labels = (*languages, UNDETERMINED)
    letter_flags = pc.match_substring_regex(texts, r"\pL").to_pylist()
    for (start, end), has_letter in zip(pairwise(text_bounds), letter_flags):
        if not (has_letter and languages):
            yield UNDETERMINED, 0.0, []
            continue
        shares = select_mixture(
            likelihoods[:, start:end], penalty + math.log(end - start) / 2
        )
        top_index = (
            shares if shares[:-1].any() else log_likelihoods[:, start:end].sum(axis=1)
        )[:-1].argmax()
        yield labels[top_index], shares[top_index], [
            (label, share) for label, share in zip(labels, shares) if share
        ]


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets, each word's start offset into them, and the text boundaries as word offsets.

    An n-gram ends at every byte of a word and at its trailing delimiter, and never includes the previous word.
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    letters = np.insert(
        np.frombuffer(data.tobytes().translate(_LETTERS), np.uint8), offsets[1:], 0
    )
    is_letter = letters > 0
    follows_letter = np.roll(is_letter, 1)
    ngrams = letters.astype(np.uint32)
    for _ in range(_GRAM_BYTES - 1):
        ngrams = (np.roll(ngrams, 1) << 8) * follows_letter | letters
    is_ngram_end = is_letter | follows_letter
    is_word_start = is_letter & ~follows_letter
    text_bounds = np.searchsorted(
        np.flatnonzero(is_word_start), offsets + np.arange(len(offsets))
    )
    buckets = (ngrams[is_ngram_end] * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)).astype(
        np.intp
    )
    return buckets, np.flatnonzero(is_word_start[is_ngram_end]), text_bounds


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        for lang in set(batch["lang"].to_pylist()) - {UNDETERMINED}:
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], _PORTION_BYTES
            ):
                counts[lang] += np.bincount(
                    _hash_ngrams(chunk["text"])[0], minlength=_BUCKETS
                )
            _check_language_count(counts)
    release_memory()
    for lang, lang_counts in counts.items():
        buckets = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "count": lang_counts[buckets],
            }
        )


def _check_language_count(languages: Collection[str]) -> None:
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
