import random

import pytest

from aidlens.llm import queries
from aidlens.llm.lines import LineDeduplicator, _unresolved_entries
from aidlens.session import temporary_settings
from aidlens.sources.inputs import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    check_and_select_retained,
    generate_text,
    split_on_whitespace,
    read_stored_rows,
)
from tests.support import assert_rows, work_done

pytestmark = pytest.mark.usefixtures("no_python_tasks")


def brute_force_line_dedup(rows, threshold=0.8):
    """Deduplicate lines by computing each line's Jaccard similarity to all earlier lines."""
    seen_word_sets, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines, removed = (text or "").split("\n"), []
        for line_number, line in enumerate(lines):
            if words := frozenset(split_on_whitespace(line.lower())):
                overlaps = (
                    (len(words & other), len(words) + len(other))
                    for other in seen_word_sets
                )
                removed += [line_number] * any(
                    overlap / (total - overlap) >= threshold
                    for overlap, total in overlaps
                )
                seen_word_sets.add(words)
        remaining = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results[doc_id, text] = (doc_id, text and remaining, removed)
    return [results[row] for row in rows]


def perturb_line(rng, line):
    """Drop or alter up to about a quarter of the words and reorder them, so many variants fall near the threshold."""
    words = line.split()
    for index in rng.sample(range(len(words)), rng.randrange(len(words) // 4 + 2)):
        words[index] = rng.choice(
            ["", f"new{rng.randrange(999)}", words[index].upper()]
        )
    rng.shuffle(words)
    return rng.choice(" \t").join(words)


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_line_dedup(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert_rows(queries.line_dedup(spark, small_dir), expected)


@pytest.mark.parametrize("threshold", [0.8, 0.6, 0.5])
def test_variable_length_variants_and_edge_cases_match_brute_force(
    spark, no_broadcasts, threshold
):
    rng = random.Random(5)
    lines = [
        generate_text(size, size)
        for size in (1, 4, 5, 9, 10, 20, 52, 56, 150, 160, 700)
    ]
    lines += [generate_text(seed, 6, vocabulary=12) for seed in range(10)]
    rows = EDGE_CASE_ROWS + [
        (doc_id, "\n".join(perturb_line(rng, rng.choice(lines)) for _ in range(4)))
        for doc_id in range(150)
    ]
    rows += rows[::4]
    report_df = LineDeduplicator(threshold, rarity_buckets=512).report(
        documents(spark, rows)
    )
    assert_rows(report_df, brute_force_line_dedup(rows, threshold))


def test_lines_with_rare_and_common_words_match_at_exact_threshold(spark):
    rng, rows = random.Random(7), []
    for doc_id in range(0, 1200, 2):
        size = 5 * rng.randint(1, 6)
        common = rng.sample(range(15), rng.randint(0, min(size, 15)))
        mid_frequency = rng.sample(range(15, 600), rng.randint(0, size - len(common)))
        rare = rng.sample(range(600, 10**6), size - len(common) - len(mid_frequency))
        words = [f"w{word_id}" for word_id in rare + mid_frequency + common]
        subset = rng.choice([words[size // 5 :], rng.sample(words, size * 4 // 5)])
        rows += zip(rng.sample([doc_id, doc_id + 1], 2), map(" ".join, (words, subset)))
    assert_rows(
        LineDeduplicator().report(documents(spark, rows)), brute_force_line_dedup(rows)
    )


def test_removes_near_duplicates_of_already_removed_lines(spark):
    rows = [
        (1, "a b c d\n\nfirst\r\nFIRST\n"),
        (2, "a b c d e\nsecond"),
        (3, "a b c d e f\n \nthird"),
        (4, "Second\n\nthird"),
        (5, "a b c x"),
        (6, None),
        (7, "\n"),
    ]
    df = documents(spark, rows)
    expected = [(1, "a b c d\n\nfirst\r\n"), (2, "second"), (3, " \nthird"), *rows[4:]]
    assert_rows(
        check_and_select_retained(
            LineDeduplicator(rarity_buckets=64).deduplicate(df), df
        ),
        expected,
    )


def test_large_clusters_keep_only_first_line_despite_earlier_false_positive_candidate(
    spark,
):
    base_a = generate_text("one", 30)
    base_b = generate_text("other", 30)
    variants_df = spark.range(2, 20_000).selectExpr(
        "id", f"concat(if(id % 2 = 0, '{base_a}', '{base_b}'), ' number', id)"
    )
    df = spark.sql(
        f"select 0L as doc_id, '{base_a} {generate_text('more', 9)}' as text"
    ).union(variants_df)
    assert sorted(
        row.doc_id for row in LineDeduplicator().deduplicate(df).collect()
    ) == [0, 2, 3]


def test_rebuilds_document_with_many_lines_in_one_pass(spark):
    unique_text = "\n".join(f"line{line_number}" for line_number in range(60_000))
    df = documents(spark, [(1, f"{unique_text}\n{unique_text}")])
    assert_rows(
        check_and_select_retained(LineDeduplicator().deduplicate(df), df),
        [(1, unique_text)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        LineDeduplicator(rarity_buckets=64).report(documents(spark, [])).collect() == []
    )


def test_unresolved_entries_does_not_shuffle_two_line_runs(spark):
    id_exprs = ("id % 2 as line_id", "0L as first_id", "1L as last_id")
    entries_df = spark.range(10_000).selectExpr(
        "id div 2 as run", "int(id div 2) as rank", "2L as members", *id_exprs
    )
    lines_df = spark.range(2).selectExpr(
        "id as line_id", "1L as size", "array(7) as codes"
    )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    ), work_done(spark) as metrics:
        unresolved_df = _unresolved_entries(
            entries_df, spark.range(5, 6).toDF("line_id"), lines_df
        )
    assert metrics["shuffled_rows"] < 1000 and unresolved_df.count() == 10_000
    assert _unresolved_entries(
        entries_df, spark.range(1, 2).toDF("line_id"), lines_df
    ).isEmpty()


@pytest.mark.parametrize(
    "sizes, kept_lines",
    [((30, 42), set()), ((10, 11, 40), {0, 1}), ((5, 20, 21), {1, 2})],
)
def test_runs_shared_by_few_lines_keep_only_possible_matches(spark, sizes, kept_lines):
    keys_by_line = [[*range(4), *range(100 * size, 101 * size - 4)] for size in sizes]
    rows = [
        (line_id, len(line_keys), 1, line_keys)
        for line_id, line_keys in enumerate(keys_by_line)
    ]
    lines_df = create_small_dataframe(
        spark, rows, "line_id long, size long, digest long, keys array<long>"
    )
    assert {
        row.line_id for row in LineDeduplicator()._shared_entries(lines_df).collect()
    } == kept_lines
