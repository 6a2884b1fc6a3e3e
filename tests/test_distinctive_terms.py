import math
import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from aidlens.operators import tfidf
from aidlens.sources.inputs import create_small_dataframe
from tests.support import assert_rows


@pytest.mark.parametrize("likely_score", [0.03, 0.9])
def test_pruning_rare_terms_preserves_top_terms(spark, monkeypatch, likely_score):
    monkeypatch.setattr(tfidf, "_LIKELY_SCORE", likely_score)
    rng = random.Random(2)
    texts = [
        [f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(6))]
        for _ in range(300)
    ]
    topics = [
        ["cued"] * ("w2" in text) + ["even"] * (doc_id % 2) + ["rare"] * (doc_id < 4)
        for doc_id, text in enumerate(texts)
    ]
    idf = {
        term: math.log(301 / (1 + n)) + 1
        for term, n in Counter(t for text in texts for t in set(text)).items()
    }
    raw_tfidf = [
        {term: text.count(term) * idf[term] for term in text} for text in texts
    ]
    vectors = [
        {term: value / math.hypot(*vector.values()) for term, value in vector.items()}
        for vector in raw_tfidf
    ]
    expected = []
    for label in ("cued", "even", "rare"):
        positives, negatives = (
            [
                vector
                for vector, labels in zip(vectors, topics)
                if (label in labels) == has_label
            ]
            for has_label in (True, False)
        )
        doc_freqs = Counter(term for vector in positives for term in vector)
        means = {
            term: [
                fmean(vector.get(term, 0) for vector in group)
                for group in (positives, negatives)
            ]
            for term in doc_freqs
        }
        top_terms = sorted(
            (-round(pos_mean - neg_mean, 8), term)
            for term, (pos_mean, neg_mean) in means.items()
        )[:3]
        expected += [
            (label, rank, term, -score, doc_freqs[term])
            for rank, (score, term) in enumerate(top_terms, start=1)
        ]
    df = create_small_dataframe(
        spark,
        zip(range(300), texts, topics),
        "doc long, tokens array<string>, topics array<string>",
    )
    assert_rows(tfidf.select_distinctive_terms(df, col("tokens"), 3), expected)
