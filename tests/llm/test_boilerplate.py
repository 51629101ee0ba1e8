from collections import defaultdict

from pyspark.sql.functions import explode, lit, sequence, xxhash64

from ebbline.llm import queries
from ebbline.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from ebbline.llm.queries_sql import TEXTS_WITHOUT_BOILERPLATE
from tests.helpers import assert_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    make_random_text,
    sql_rows,
)


def reference_remove_boilerplate(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").encode().split(b"\n"):
            if line.strip() and site is not None:
                sites_by_line[line.strip()].add(site)

    def clean_text(text: str) -> str:
        return "\n".join(
            line
            for line in text.split("\n")
            if len(sites_by_line[line.encode().strip()]) < min_sites
        )

    return [(doc_id, text and clean_text(text), site) for doc_id, text, site in rows]


def test_detects_boilerplate_by_distinct_site_count_not_frequency(spark):
    rows = [
        (
            n,
            f"On three\n{make_random_text(n, 5)}\n\n  Everywhere\r\nOn three",
            f"site{n % 3}",
        )
        for n in range(9)
    ]
    rows += [
        (n, f"On two\nEverywhere\n{make_random_text(n, 5)}\n", [None, "a", "b"][n % 3])
        for n in range(10, 70)
    ]
    rows += [
        (None, "Everywhere", None),
        (5, "Everywhere\nOn three", "site0"),
        (6, "Everywhere\nown\n" * 20_000, "a"),
    ]
    docs = documents(spark, [*rows, *rows[:2], *make_edge_case_rows()])
    result = assert_columns_preserved(remove_boilerplate(docs, min_sites=3), docs)
    assert_rows(
        result,
        reference_remove_boilerplate([*rows, *rows[:2], *make_edge_case_rows()], 3),
    )
    assert (5, "", "site0") in result and sum(
        "On two" in (text or "") for _, text, _ in result
    ) == 60


def test_spare_first_keeps_first_occurrence(spark):
    rows = [
        (3, "Story\nMenu", "a"),
        (2, "Story\nMenu\nStory", "b"),
        (1, "Menu\nOwn", "c"),
        (4, "Story", "c"),
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, rows), min_sites=3, spare_first=True, count_as="n"
    )
    assert_rows(
        cleaned_df.select("doc_id", "text", "n"),
        [(1, "Menu\nOwn", 0), (2, "Story", 2), (3, "", 2), (4, "", 1)],
    )


def test_site_counts_are_exact_near_threshold(spark):
    site_counts = [*range(990, 1010), 5, 700, 1400, 5000]
    lines = spark.createDataFrame([(n,) for n in site_counts], "line int")
    sites = lines.select("line", explode(sequence(lit(1), "line")).alias("n"))
    result = find_boilerplate_lines(
        sites.select("line", xxhash64("line", "n").alias("site")), 1000, 10
    ).collect()
    assert {row.line for row in result} == {n for n in site_counts if n >= 1000}
    assert {row.line for row in result if not row.is_exact} == {1400, 5000}
    assert all(row.n_sites == row.line for row in result if row.is_exact)


def test_query_matches_reference_sql(spark, small):
    expected = sql_rows(TEXTS_WITHOUT_BOILERPLATE, small)
    assert_rows(queries.boilerplate_removal(spark, small), expected)
    assert any(removed for _, removed, _ in expected)


def test_handles_empty_input(spark):
    assert remove_boilerplate(documents(spark, [])).isEmpty()
