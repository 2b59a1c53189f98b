"""Tests for the built-in corpus queries and the pipeline on sample and edge-case tables."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tapewatch.llm import queries, sql
from tests.builders import rows
from tests.comparison import assert_same_result, run_sql
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    records,
    with_clashing_columns,
)
from tests.llm.test_mixing import assert_sources_meet_targets
from tests.llm.test_simhash import expected_groups


def read_stored_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.mark.parametrize(
    "name",
    ["backoff_scores", "host_quality", "deduplicated_lines", "hamming_neighbours"],
)
def test_query_matches_reference_sql(spark, small_data, name):
    expected = run_sql(sql.get_query_sql(name), small_data)
    assert_same_result(getattr(queries, name)(spark, small_data), expected)


def test_toxicity_f1_exceeds_threshold_on_held_out_documents(spark, medium_data):
    labels = dict(read_stored_rows(medium_data, "labels", "doc_id", "toxic"))
    scored = records(queries.toxicity_scores(spark, medium_data))
    held_out = [row for row in scored if row["held_out"] and row["doc_id"] in labels]
    confusion = Counter((labels[row["doc_id"]], row["predicted"]) for row in held_out)
    assert len(scored) == len(read_stored_rows(medium_data, "documents", "doc_id"))
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.75
    )


def test_page_main_text_extracts_only_article_text(spark, medium_data):
    expected = []
    for page_id, page in read_stored_rows(medium_data, "pages", "page_id", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected.append((page_id, "\n\n".join(filter(None, blocks))))
    assert rows(
        queries.page_main_text(spark, medium_data), "page_id", "text"
    ) == sorted(expected)


def test_simhash_source_mix_and_token_file_queries_on_sample_data(spark, small_data):
    documents = read_stored_rows(small_data, "documents", "doc_id", "text", "source")
    assert rows(queries.simhash_groups(spark, small_data)) == sorted(
        expected_groups(documents)
    )
    plan = records(queries.source_mix(spark, small_data))
    assert_sources_meet_targets(plan)
    targets = {row["source"]: row["target"] for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in plan))
    files = rows(queries.huffman_token_files(spark, small_data))
    assert [row[0] for row in files] == sorted(row[0] for row in documents)
    assert [start + length for _, start, length, _ in files[:-1]] == [
        row[1] for row in files[1:]
    ]


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    original = generate_text(0, 2_000)
    passage = generate_text(1, 36)
    documents = [(n, generate_text(n), "large") for n in range(10, 40)] + [
        (1, f"{original}\n{passage}", "large"),
        (2, "too short", "large"),
        (3, None, None),
        (4, f"{passage}\n{generate_text(4)}", None),
        (5, original, "large"),
        (6, original.upper(), "large"),
        (None, generate_text(7), None),
        (None, generate_text(7), None),
    ]
    docs_df = input_df = with_clashing_columns(make_documents_df(spark, documents))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(records(docs_df))

    filtered, trimmed, deduplicated, mixed, _ = (
        Counter(r["doc_id"] for r in result) for result in results
    )
    assert Counter(row[0] for row in documents) - filtered == {2: 1, 3: 1}
    assert filtered - trimmed == {5: 1}
    assert trimmed - deduplicated == {6: 1, None: 1}
    assert [row["text"] for row in results[3] if row["doc_id"] == 4] == [
        generate_text(4)
    ] * 3
    assert Counter(row["doc_id"] for row in results[4] if row["start"] == 0) == mixed


def test_pipeline_handles_empty_input(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
