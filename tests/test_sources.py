"""The edge-case and malformed strings in this module are synthetic test data."""

import json
from datetime import datetime
from math import nan
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.operators.history import History
from ebbline.sources import files, quality_log, tracking
from ebbline.sources.csv_files import NULL_TOKENS, export_csv, scan_csv
from ebbline.sources.tables import (
    append_table,
    read_table,
    replace_table,
    scratch_tables,
)
from tests.helpers import collect_column, make_indexed_df, collect_sorted_rows

EDGE_CASE_TEXTS = [
    "a\r\nb",
    "\r",
    "\n",
    '"',
    '""',
    "\\",
    '\\"',
    " a ",
    "#a",
    ",",
    "\ufeffa",
    "\0",
    "x",
    " NA",
]


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.none() | st.text('ab,"\\\r\n #é'), min_size=40, max_size=40))
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    path, texts = str(tmp_path_factory.mktemp("csv") / "export"), [
        *texts,
        *EDGE_CASE_TEXTS,
        *NULL_TOKENS,
    ]
    export_csv(
        make_indexed_df(spark, "x string", texts).select("x", "id").repartition(3), path
    )
    expected = [None if text in NULL_TOKENS else text for text in texts]
    assert (
        collect_column(scan_csv(spark, path, {"x": "string", "id": "int"}), "x")
        == expected
    )


def test_csv_schema_inference_ignores_null_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,fee,total,none\r\n1,NA,2.5,\r\n2,1.5, ,\r\n")
    inferred_df = scan_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_sorted_rows(inferred_df) == [
        (1, None, "2.5", None),
        (2, 1.5, " ", None),
    ]


@pytest.mark.parametrize(
    "content",
    ["b,a\n1,2\n", "a,b\n1,2,3\n", "a,b\n1,x\n"],
    ids=["header", "width", "type"],
)
def test_csv_schema_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|cannot be cast"):
        scan_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


def test_replace_table_supports_self_overwrite_and_preserves_data_on_failure(
    spark, output
):
    append_table(spark.range(2), output, "t")
    replace_table(
        read_table(spark, output, "t").selectExpr("id + 10 AS id"), output, "t"
    )
    with pytest.raises(Exception, match="broken"):
        replace_table(
            spark.range(1).selectExpr("bigint(raise_error('broken')) AS id"),
            output,
            "t",
        )
    append_table(spark.range(1), output, "t")
    assert collect_sorted_rows(read_table(spark, output, "t")) == [(0,), (10,), (11,)]
    replace_table(spark.range(5, 6), output, "t")
    assert collect_sorted_rows(spark.read.parquet(f"{output}/t.parquet")) == [(5,)]


def test_replace_table_recovers_from_crash_between_renames(spark, output, monkeypatch):
    def fail_on_new_table_rename(spark, source, target, rename=files.rename):
        if "/new/" in source:
            raise OSError("power cut")
        rename(spark, source, target)

    replace_table(spark.range(1), output, "t")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "rename", fail_on_new_table_rename)
        replace_table(spark.range(1, 2), output, "t")
    replace_table(
        read_table(spark, output, "t").selectExpr("id + 10 AS id"), output, "t"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{output}/t.parquet")) == [(11,)]


def test_scratch_tables_are_deleted_on_exit(spark):
    with scratch_tables(spark) as materialize:
        (path,) = files.list_input_files(materialize(spark.range(3).coalesce(1)))
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_csv_is_splittable_when_multi_line_is_disabled(spark, tmp_path, configured):
    configured({"spark.sql.files.maxPartitionBytes": 4000})
    (tmp_path / "a.csv").write_text(
        "id,x\n" + "".join(f'{n},"a,""b"""\n' for n in range(1000))
    )
    unsplit_df, split_df = (
        scan_csv(spark, str(tmp_path), {"id": "int", "x": "string"}, multi_line=enabled)
        for enabled in (True, False)
    )
    assert (
        split_df.rdd.getNumPartitions() > unsplit_df.rdd.getNumPartitions() == 1
        and collect_sorted_rows(split_df) == collect_sorted_rows(unsplit_df)
    )


def test_log_append_assigns_unique_ids_without_scanning_existing_entries(
    spark, output, monkeypatch
):
    metrics = (f"0.5D AS {name}" for name in ("roc_auc", "precision", "recall", "f1"))
    batches_df = spark.range(6).selectExpr(
        "string(id % 3) AS model_name", "id div 3 + 1 AS batch_no", *metrics
    )
    with monkeypatch.context() as patch:
        patch.setattr(quality_log, "scan_metrics_log", None)
        quality_log.append_metrics_log(
            batches_df.limit(1).selectExpr("*", "100L AS entry_id"), output
        )
        for _ in range(2):
            quality_log.log_batches(batches_df, output)
    assert collect_column(
        quality_log.scan_metrics_log(spark, output), "entry_id", "entry_id"
    ) == list(range(100, 113))


def test_log_runs_reuses_experiment_id_from_input(spark, awkward, output):
    experiment = read_table(spark, awkward, "experiments").first()
    tracking.log_runs(
        spark, output, [tracking.Run(experiment.experiment_name, "run", 5)], awkward
    )
    assert read_table(spark, output, "experiments").collect() == [experiment]
    assert (
        read_table(spark, output, "runs").first().experiment_id
        == experiment.experiment_id
    )


def test_metrics_log_starts_empty_and_preserves_entries_on_append(spark, output):
    empty_df = quality_log.scan_metrics_log(spark, output)
    schema = "model_name string, batch_no long, n_rows long, roc_auc double, precision double, recall double, f1 double"
    batches_df = spark.createDataFrame(
        [("m", n, 100, nan, 1 / 3, 0.0, None) for n in (1, 2)], schema
    )
    timestamps = [datetime(2025, 3, 9, 2, 30, 0, 123456), datetime(2025, 3, 10)]
    for timestamp in timestamps:
        quality_log.log_batches(batches_df, output, timestamp)
    log_df = quality_log.scan_metrics_log(spark, output)
    assert empty_df.isEmpty() and empty_df.dtypes == log_df.dtypes
    assert collect_sorted_rows(log_df) == [
        (n + 1, "m", timestamps[n // 2], 100, None, 1 / 3, 0, None) for n in range(4)
    ]
    lines = [
        line
        for file in Path(output).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert [json.loads(line)["precision"] for line in lines] == [1 / 3] * 4


def test_artifact_path_prevents_path_traversal():
    assert Path(tracking.artifact_path("/out", "../../etc")).parent == Path(
        "/out/artifacts"
    )
