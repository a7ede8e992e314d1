"""Tests for each corpus pipeline stage, and for every job on empty input."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from isohyet.llm.__main__ import JOBS
from isohyet.llm.tables import SCHEMAS
from isohyet.workspace import materialize_columnar
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    sort_rows,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_packing import (
    count_contiguous_sequences,
    generate_expected_chunks,
    get_tokenizer_path,
)
from tests.support.frames import arrow_table, create_dataframe, collect_sorted_rows


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no-corpus")
    for name, schema in SCHEMAS.items():
        pq.write_table(arrow_table(schema, []), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, small_dir):
    rows = read_table_rows(
        small_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    rows += [
        (doc_id and doc_id + 10**6, text, None, None, None)
        for doc_id, text in make_edge_case_rows()
    ]
    conflicting_output_columns = {
        name: lit(name)
        for name in ("kept", "score", "spans", "kept_text", "matches", "offset")
    }
    stage_dfs = [
        with_conflicting_columns(
            create_dataframe(spark, SCHEMAS["documents"], rows)
        ).withColumns(conflicting_output_columns)
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_columnar(stage(spark, stage_dfs[-1], small_dir)))
    *document_dfs, packed_df = stage_dfs
    assert [df.dtypes for df in document_dfs] == [stage_dfs[0].dtypes] * 5
    assert_conflicting_columns_preserved(document_dfs[-1])
    raw, quality_filtered, deduplicated, repeats_removed, decontaminated = (
        collect_sorted_rows(df, "doc_id", "text") for df in document_dfs
    )

    quality_labels = dict(read_table_rows(small_dir, "labels", "doc_id", "quality"))
    assert set(quality_filtered) < set(raw)
    assert dict(quality_filtered).keys() & quality_labels.keys() == {
        doc_id for doc_id, label in quality_labels.items() if label
    }

    groups = brute_force.find_near_duplicate_groups(quality_filtered)
    assert deduplicated == sort_rows(
        {
            row
            for row, (doc_id, _, component_id) in zip(quality_filtered, groups)
            if doc_id == component_id
        }
    )

    removal_results = brute_force.remove_repeated_word_spans(
        [text for _, text in deduplicated], 50
    )
    expected_rows = [
        (doc_id, remaining.decode(errors="ignore") if spans else text, spans)
        for (doc_id, text), (spans, remaining) in zip(deduplicated, removal_results)
    ]
    assert repeats_removed == sort_rows(
        (doc_id, text) for doc_id, text, spans in expected_rows if text or not spans
    )
    assert document_dfs[3].filter("n_chars != length(text)").isEmpty()

    benchmark_items = read_table_rows(small_dir, "benchmark", "item_id", "text")
    assert decontaminated == [
        row
        for row in repeats_removed
        if not brute_force.find_contained_items(row[1], benchmark_items)
    ]
    assert (
        len(raw) > len(quality_filtered) > len(deduplicated)
        and deduplicated != repeats_removed
        and len(repeats_removed) > len(decontaminated)
    )

    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(generate_expected_chunks(decontaminated, get_tokenizer_path()))
    assert count_contiguous_sequences(packed_df, 2048) < len(decontaminated)


def test_removes_repeated_passage_of_short_words(spark, no_corpus):
    passage = " ".join(map(str, range(51)))
    texts = [f"one {passage} two", f"three {passage}", passage, "four"]
    docs_df = create_dataframe(
        spark,
        SCHEMAS["documents"],
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)],
    )
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, no_corpus)
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_chars") == [
        (0, "one  two", 8),
        (1, "three ", 6),
        (3, "four", 4),
    ]


@pytest.mark.parametrize("job", [corpus_pipeline.run, *JOBS.values()])
def test_empty_input_returns_empty_result(spark, no_corpus, job):
    assert job(spark, no_corpus).collect() == []
