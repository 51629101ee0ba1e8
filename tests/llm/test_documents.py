import pytest
from pyspark.sql.functions import negate

from ebbline.llm import documents
from ebbline.sources.tables import materialize
from tests.helpers import assert_rows


@pytest.mark.parametrize(
    "max_bits, most_passing", [(documents.MAX_FILTER_BITS, 200), (128, 700), (10, 1000)]
)
def test_applies_annotations_regardless_of_bitmap_saturation(
    spark, monkeypatch, max_bits, most_passing
):
    monkeypatch.setattr(documents, "MAX_FILTER_BITS", max_bits)
    docs = spark.range(1000).selectExpr(
        "nullif(id, 0) AS doc_id", "string(nullif(id, 10)) AS text", "id"
    )
    annotations_df = materialize(
        docs.where("id % 10 = 0").select(documents.document_key().alias("doc"), "id")
    )
    assert (
        100
        <= docs.where(
            documents.might_match_key(documents.document_key(), annotations_df)
        ).count()
        <= most_passing
    )
    annotated_df = documents.apply_annotations(
        docs,
        annotations_df,
        lambda df, annotation: df.select("id", negate(annotation.id)),
    )
    assert_rows(annotated_df, [(n, None if n % 10 else -n) for n in range(1000)])
