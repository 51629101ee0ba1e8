"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. See the operator docstrings for how null, empty, long and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from ebbline.llm.boilerplate import remove_boilerplate
from ebbline.llm.execution import workspace
from ebbline.llm.near_duplicates import drop_near_duplicates
from ebbline.llm.packing import split_into_pieces, pack_pieces
from ebbline.llm.quality import filter_documents
from ebbline.llm.queries import PACKED_END_ID, WORD_TOKENIZER, tokenizer_file
from ebbline.llm.secret_scan import redact_secrets
from ebbline.llm.tokenizing import tokenize
from ebbline.session import new_shared_path
from ebbline.sources.tables import materialize, read_table, releasing_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources that mostly fail the quality rules."""
    return filter_documents(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping the first occurrence of each. No documents are dropped."""
    return remove_boilerplate(docs, spare_first=True)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No documents are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a packed sequence."""
    chunks = split_into_pieces(
        tokenize(docs, tokenizer_file(WORD_TOKENIZER), PACKED_END_ID)
    )
    return pack_pieces(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    output_path = new_shared_path(spark, "packed")
    with workspace(spark) as checkpoint:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            with releasing_scratch(spark):
                result = stage(spark, docs, sf_dir)
                docs = (
                    checkpoint(result)
                    if stage_number < len(STAGES)
                    else materialize(result, output_path)
                )
    return docs
