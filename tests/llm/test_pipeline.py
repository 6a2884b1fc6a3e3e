import zlib

import pytest

import corpus_pipeline
from aidlens.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    id_bytes,
    check_and_select_retained,
    generate_text,
)
from tests.support import assert_rows, physical_plan, rows_of

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text("item", 30)
FOOTER = generate_text("footer", 12)
CHANT = "la di da do re " * 300

# Maps doc_id to (text, stage expected to drop it). The stage is None for retained documents.
CASES = {
    1: (f"{generate_text(1, 900)}\n{FOOTER}", None),
    2: (f"{generate_text(2, 50)}\n{FOOTER} today", None),
    3: ("12345 !!!", "language_id"),
    4: (None, "language_id"),
    5: (f"{generate_text(1, 900)}\n{FOOTER}", "line_dedup"),
    6: (CHANT, None),
    7: (f"{CHANT} with three more", "simhash_near_dedup"),
    8: (f"{generate_text(8, 40)} {ITEM}", "benchmark_decontamination"),
}


def write_tables(spark, data_dir, rows):
    df = documents(
        spark,
        [
            (doc_id, text, "xx" if doc_id != 2 else None, None, None)
            for doc_id, text in rows
        ],
        DOCUMENTS_SCHEMA,
    )
    df.write.parquet(f"{data_dir}/documents.parquet")
    documents(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return df


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = write_tables(
        spark,
        data_dir,
        [(doc_id, text) for doc_id, (text, _) in CASES.items()] + EDGE_CASE_ROWS,
    )
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, data_dir))
    return stage_outputs


def test_each_filter_drops_expected_documents_and_preserves_schema(results):
    expected_ids = {doc_id for doc_id, _ in EDGE_CASE_ROWS[3:]} | CASES.keys()
    for name, _ in corpus_pipeline.STAGES[:-1]:
        expected_ids -= {
            doc_id for doc_id, (_, dropped_by) in CASES.items() if dropped_by == name
        }
        assert {
            doc_id
            for doc_id, _ in rows_of(
                check_and_select_retained(results[name], results["input"])
            )
        } == expected_ids, name


def test_line_dedup_updates_text_and_n_chars(results):
    (row,) = results["benchmark_decontamination"].filter("doc_id = 2").collect()
    assert (row.text, row.n_chars) == (generate_text(2, 50), len(generate_text(2, 50)))


def test_packs_all_tokens_of_retained_documents(results, tokenize):
    expected = []
    for doc_id, text in (
        results["benchmark_decontamination"].select("doc_id", "text").collect()
    ):
        token_ids = tokenize(text) + [0]
        chunks = {
            start: id_bytes(token_ids[start : start + 1024])
            for start in range(0, len(token_ids), 1024)
        }
        expected += [
            (doc_id, start, chunk, zlib.crc32(chunk)) for start, chunk in chunks.items()
        ]
    assert_rows(
        results["packing"].select("doc_id", "start", "ids", "ids_crc32"), expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and {"sequence_id", "offset", "ids"} <= set(
        packed_df.columns
    )


def test_language_id_runs_eagerly_within_stage_to_keep_batches_small(spark, results):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, results["language_id"], ""
    )
    assert (
        "Python" not in physical_plan(filtered_df)
        and filtered_df.count() == results["language_id"].count()
    )
