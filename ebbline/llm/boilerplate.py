"""Remove boilerplate lines shared by many sites, such as cookie notices, menus and licence lines.

Boilerplate is detected by distinct site count, not frequency, so a line that one site repeats on every page is kept.
Each task tracks a line's sites in a HyperLogLog sketch of bounded size, and the aggregation merges the sketches.
Exact distinct counts are computed only for lines whose estimate is too close to the threshold to be reliable.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ebbline.functions.sql_text import quote
from ebbline.llm.documents import document_key, let, apply_annotations, with_text
from ebbline.llm.execution import workspace
from ebbline.operators.joins import lookup
from ebbline.sources.tables import Materializer, materialize

MIN_SITES = 10
SKETCH_BITS = 10

# Skip the exact count when an estimate is this many standard errors away from the threshold.
STANDARD_ERRORS = 6

_TRIM_CHARS = " \t\x0b\x0c\r"


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line with its document, site, position and a 128-bit hash of the trimmed text."""
    lines = posexplode(split("text", "\n")).alias("place", "text")
    return (
        docs.select(
            document_key().alias("doc"),
            col(quote(site_col)).cast("string").alias("site"),
            "text",
        )
        .select(
            "doc", when(col("site").isNotNull(), xxhash64("site")).alias("site"), lines
        )
        .withColumn("text", btrim("text", lit(_TRIM_CHARS)))
        .where("text != ''")
        .select("doc", "site", "place", unhex(md5("text")).alias("line"))
    )


def find_boilerplate_lines(
    lines: DataFrame,
    min_sites: int,
    sketch_bits: int,
    persist: Materializer = materialize,
) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` distinct sites, with ``n_sites`` and an ``is_exact`` flag."""
    margin = max(1.0, min_sites * STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    line_sites = lines.where("site IS NOT NULL").select("line", "site")
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites")
    candidates = persist(
        line_sites.groupBy("line")
        .agg(estimate)
        .where(col("n_sites") >= min_sites - margin)
    )
    is_certain = col("n_sites") >= min_sites + margin
    borderline = lookup(
        line_sites, candidates.where(~is_certain).select("line"), ["line"], "left_semi"
    )
    exact_counts = borderline.groupBy("line").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.where(col("n_sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return confirmed.unionByName(
        candidates.where(is_certain).withColumn("is_exact", lit(False))
    )


def _exclude_first_occurrences(lines: DataFrame) -> DataFrame:
    position = struct("doc", "place")
    return lookup(
        lines, lines.groupBy("line").agg(F.min(position).alias("first")), ["line"]
    ).where(position != col("first"))


def _remove_lines(positions: Column) -> Column:
    """Return the text without the lines at ``positions``, which must be in ascending order."""

    def get_remaining_lines(lines: Column) -> Column:
        lower_bounds = array_prepend(positions, -1)
        upper_bounds = array_append(positions, size(lines))
        return flatten(
            zip_with(
                lower_bounds,
                upper_bounds,
                lambda lo, hi: F.slice(lines, lo + 2, hi - lo - 1),
            )
        )

    return array_join(let(split("text", "\n"), get_remaining_lines), "\n")


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    spare_first: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from each text, preserving all rows and columns.

    Lines are split on line feeds and compared after trimming whitespace. ``spare_first`` keeps the first occurrence
    of each such line, by ``doc_id``, so an article copied by many sites is not lost from the corpus.
    ``count_as`` names an output column for the number of lines removed.

    Blank lines and null or empty texts are unchanged, and a text containing only boilerplate becomes empty. Null
    sites are not counted, but their rows are still cleaned. Duplicate rows do not affect site counts and are cleaned
    identically, and a null id sorts first. Texts are not truncated, and an empty table gives an empty result.
    """
    with workspace(docs.sparkSession) as persist:
        lines = persist(_explode_lines(docs, site_col))
        boilerplate = persist(
            find_boilerplate_lines(lines, min_sites, sketch_bits, persist).select(
                "line"
            )
        )
        to_remove = lookup(lines.drop("site"), boilerplate, ["line"], "left_semi")
        if spare_first:
            to_remove = _exclude_first_occurrences(persist(to_remove))
        annotations = materialize(
            to_remove.groupBy("doc").agg(
                sort_array(collect_set("place")).alias("places")
            )
        )

    def clean_text(df: DataFrame, annotation: Column) -> DataFrame:
        cleaned = with_text(
            df, annotation.isNotNull(), _remove_lines(annotation.places)
        )
        n_removed = zeroifnull(array_size(annotation.places)).cast("bigint")
        return cleaned.withColumn(count_as, n_removed) if count_as else cleaned

    return apply_annotations(docs, annotations, clean_text)
