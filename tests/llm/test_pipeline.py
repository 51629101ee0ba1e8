import pyarrow.parquet as pq

import corpus_pipeline
from ebbline.llm.secret_scan import MASK
from tests.helpers import assert_rows
from tests.llm.corpora import (
    assert_contiguous_packing,
    documents,
    apply_random_edits,
    reference_token_ids,
    make_edge_case_rows,
    make_random_text,
    make_documents_table,
)


def test_pipeline_applies_every_stage_with_edge_case_rows(
    spark, output, word_tokenizer
):
    clean_rows = [(n, make_random_text(n, 80), f"site{n}") for n in range(12)]
    # Dummy password for testing, not a real credential.
    text_with_secret = f"{make_random_text(50, 40)} password=9f3a7c1e5b2d8f4a60 {make_random_text(51, 10)}"
    rows = [
        (doc_id, f"We use cookies\n{text}", site) for doc_id, text, site in clean_rows
    ]
    rows += [
        (20, clean_rows[0][1]),
        (21, apply_random_edits(clean_rows[1][1], 0, 1)),
        (22, "buy now " * 50),
        (23, text_with_secret),
        *make_edge_case_rows(),
    ]
    documents(spark, rows).write.parquet(f"{output}/documents.parquet")
    packed_rows = corpus_pipeline.run(spark, output).collect()

    valid_edge_case_rows = {
        row
        for row in make_edge_case_rows()
        if len((row[1] or "").encode().split()) >= 10
    }
    expected_docs = [
        rows[0],
        *clean_rows[1:],
        (23, text_with_secret.replace("9f3a7c1e5b2d8f4a60", MASK)),
        *valid_edge_case_rows,
    ]
    expected = [
        (doc_id, ids[start : start + 4 * 4096])
        for doc_id, ids in reference_token_ids(expected_docs, word_tokenizer, 1)
        for start in range(0, len(ids), 4 * 4096)
    ]
    assert_rows([(row.doc_id, row.ids) for row in packed_rows], expected)
    assert_contiguous_packing(packed_rows, 4096)


def test_handles_empty_input(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
