import pytest

from aidlens.operators import messages, topics
from aidlens.sources.inputs import create_small_dataframe
from tests.support import assert_rows

LABELS = ["related", "never_set", "aid2"]


@pytest.fixture
def clean(spark):
    genres = [
        (1, "direct"),
        (1, "direct"),
        (2, "news"),
        (3, "social"),
        (4, "direct"),
        (5, "news"),
    ]
    label_values = [
        (1, "101"),
        (1, "101"),
        (2, "100"),
        (3, "210"),
        (4, "101"),
        (4, "100"),
        (6, "000"),
    ]
    messages_df = create_small_dataframe(
        spark,
        [(id, "text", "NA", genre) for id, genre in genres],
        "id long, message string, original string, genre string",
    )
    category_rows = [
        (id, ";".join(map("-".join, zip(LABELS, digits))))
        for id, digits in label_values
    ]
    return messages.clean_messages(
        messages_df,
        create_small_dataframe(spark, category_rows, "id long, categories string"),
        LABELS,
    )


def test_removes_duplicates_but_keeps_conflicting_annotations(clean):
    assert_rows(
        clean,
        [
            (1, "text", None, "direct", 1, 0, 1),
            (2, "text", None, "news", 1, 0, 0),
            (3, "text", None, "social", 2, 1, 0),
            (4, "text", None, "direct", 1, 0, 1),
            (4, "text", None, "direct", 1, 0, 0),
        ],
    )


def test_genre_totals_sum_raw_label_values(clean):
    assert_rows(
        topics.genre_totals(clean),
        [("direct", 3, 3, 0, 2), ("news", 1, 1, 0, 0), ("social", 1, 2, 1, 0)],
    )


def test_training_set_excludes_labels_set_only_on_invalid_rows(clean):
    training_df, labels = topics.prepare_training_set(clean)
    assert labels == ["related", "aid2"]
    assert sorted(row.id for row in training_df.collect()) == [1, 2, 4, 4]
    assert_rows(
        topics.compute_label_totals(clean),
        [
            ("related", 1, 6, 4, True, 1),
            ("never_set", 2, 1, 0, False, None),
            ("aid2", 3, 2, 2, True, 2),
        ],
    )
