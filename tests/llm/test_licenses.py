import re

from hypothesis import given
from hypothesis import strategies as st

from aidlens.llm import queries
from aidlens.llm.license_templates import NOTICES
from aidlens.llm.licenses import LicenseScanner
from aidlens.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows, physical_plan

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


@given(
    st.lists(st.text("abc", min_size=1, max_size=8), max_size=4),
    st.text("abcd", max_size=20),
    st.integers(1, 4),
)
def test_automaton_finds_exactly_the_maximal_matches(templates, text, min_length):
    expected = []
    for template_index, template in enumerate(templates):
        for text_start in range(len(text)):
            for template_start in range(len(template)):
                length = next(
                    n
                    for n in range(99)
                    if (text + "$")[text_start + n]
                    != (template + "#")[template_start + n]
                )
                if (
                    length >= min(min_length, len(template))
                    and ("$" + text)[text_start] != ("#" + template)[template_start]
                ):
                    expected.append(
                        (template_index, text_start, template_start, length)
                    )
    automaton = SuffixAutomaton(templates, min_length)
    assert automaton.maximal_matches(text) == expected
    for end, length, _ in automaton.matching_statistics(text):
        assert length == max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in candidate for candidate in templates)
        )


def test_query_phrase_counts_match_brute_force(spark, medium_dir, tmp_path):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text") + EDGE_CASE_ROWS
    rows += [
        (-1, "CC-BY cc_by cc cc\nby ccby cc by éall rights reserved"),
        (-2, "General Public; LICENSE"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        words = tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))
        matches = {
            i: PHRASES[phrase]
            for phrase in PHRASES
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        }
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(matches, default=None),
                max(matches, default=None),
                labels,
            )
        )
    result = queries.license_scan(spark, str(tmp_path)).toArrow()
    assert_rows(result.drop_columns(["labels", "score"]), expected)
    for row in result.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0.6 <= row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_detects_every_notice_embedded_in_text(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)}\n# {notice.text.upper()}\n{generate_text(-doc_id, 9)}",
        )
        for doc_id, notice in enumerate(NOTICES)
    ]
    for row in LicenseScanner().scan(documents(spark, rows)).collect():
        matches = [(span.start_word, span.label, span.coverage) for span in row.spans]
        assert (40, NOTICES[row.doc_id].label, 1.0) in matches


def test_chains_matches_across_small_edits_but_not_large_gaps(spark):
    prefix = "Redistribution and use in source and binary forms, with or"
    suffix = "permitted provided that the following conditions"
    texts = [
        f"{prefix} lacking any change, is {suffix}",
        f"{prefix} {generate_text(0, 30)} {suffix}",
        f"{suffix} {prefix}",
        "Licensed under the Imaginary License, Version 2.0",
        "Released under the supervision of a judge",
    ]
    results_by_id = {
        row.doc_id: row
        for row in LicenseScanner().scan(documents(spark, enumerate(texts))).collect()
    }
    assert [tuple(span) for span in results_by_id.pop(0).spans] == [
        (0, 20, "bsd", False, 16 / 21)
    ]
    assert [(row.labels, row.score) for row in results_by_id.values()] == [
        ([], 0.0)
    ] * 4


def test_scan_does_not_shuffle(spark, small_dir):
    plan = physical_plan(
        LicenseScanner().scan(queries.read_table(spark, small_dir, "documents"))
    )
    assert "Exchange" not in plan and plan.count("find_notices(") == 1


def test_empty_input_returns_no_rows(spark):
    assert LicenseScanner().scan(documents(spark, [])).collect() == []
