"""Tests that tasks retried after a partial failure produce the same results as a clean run."""

import pytest
from pyspark import TaskContext

from tapewatch.llm import packing, token_files
from tapewatch.llm.queries import PACKING_VOCABULARY, load_encoder
from tests.builders import rows
from tests.llm.corpus import make_documents_df, make_documents, generate_text


@pytest.fixture
def documents(spark):
    return make_documents_df(
        spark, make_documents(*(generate_text(n, 10 * n) for n in range(60)))
    )


def fail_on_first_attempt(batch_fn):
    """Wrap a batch function so that a task's first attempt fails after yielding one batch."""

    def wrapper(*args):
        for batch in batch_fn(*args):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    return wrapper


def test_task_retry_leaves_no_partial_or_duplicate_token_files(
    documents, tmp_path, monkeypatch
):
    def write_and_read(output_dir):
        encoder = load_encoder(PACKING_VOCABULARY)
        manifest_df = token_files.write_token_files(
            documents, str(output_dir), encoder, file_bytes=500
        )
        files = {
            path.name: path.read_bytes() for path in (output_dir / "files").iterdir()
        }
        assert rows(manifest_df, "file_name") == [(name,) for name in sorted(files)]
        return rows(
            token_files.read_token_files(documents.sparkSession, str(output_dir))
        )

    expected = write_and_read(tmp_path / "calm")
    monkeypatch.setattr(
        token_files, "_write_part", fail_on_first_attempt(token_files._write_part)
    )
    assert write_and_read(tmp_path / "rough") == expected


def test_packing_is_deterministic_across_task_retries(documents, monkeypatch):
    def run_packing():
        encoder = load_encoder(PACKING_VOCABULARY)
        return rows(packing.explode_pieces(packing.pack_documents(documents, encoder)))

    expected = run_packing()
    monkeypatch.setattr(
        packing, "_pack_partition", fail_on_first_attempt(packing._pack_partition)
    )
    assert run_packing() == expected
