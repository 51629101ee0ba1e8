"""Feature encoding: label encoding, one-hot encoding, standardization and interaction terms.

Fitted state is stored in an ``Encoding``. Applying it is a projection over literals, so training data, scoring
requests and streams all get the same output columns. A categorical column needs a single lookup, so neither
the query plan nor a training row grows with its cardinality.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import combinations_with_replacement, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, expr, lit, posexplode, when

from ebbline.functions.numbers import is_finite_sql
from ebbline.functions.sql_text import (
    MAX_LINEAR_SEARCH_VALUES,
    array,
    index_of,
    constant,
    literal,
    position,
    quote,
)
from ebbline.operators.cleaning import coerce_numeric
from ebbline.operators.joins import lookup
from ebbline.operators.ordering import add_row_numbers
from ebbline.sources import files
from ebbline.sources.tables import materialize

# Above this cardinality, a column's codes are joined in instead of being inlined in the plan as a literal.
MAX_INLINED_CODES = 20_000

_ENCODING_FILE = "_encoding.json"

Vocabulary = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class ModelInput:
    """A single model input derived from one source column.

    The input is a one-hot indicator for ``equals``, the value's index in ``codes``, or otherwise the numeric value
    with nulls imputed by the SQL expression ``fill``. ``scale`` holds the mean and standard deviation.
    """

    column: str
    equals: str | None = None
    codes: Sequence[str] | None = None
    fill: str | None = None
    scale: Sequence[float] | None = None

    @property
    def name(self) -> str:
        return self.column if self.equals is None else f"{self.column}_{self.equals}"

    def sql(self) -> str:
        value_sql = quote(self.column)
        if self.equals is not None:
            value_sql = f"int({value_sql} <=> {literal(self.equals)})"
        elif self.codes is not None:
            value_sql = index_of(value_sql, self.codes)
        elif self.fill is not None:
            value_sql = f"coalesce({value_sql}, if({is_finite_sql(self.fill)}, {self.fill}, NULL))"
        if self.scale is None:
            return value_sql
        # Multiplication generates far less code than checked division, which keeps wide rows fast.
        return f"(({value_sql} - {literal(self.mean)}) * {literal(self.slope)})"

    @property
    def mean(self) -> float:
        return self.scale[0] if self.scale else 0

    @property
    def slope(self) -> float:
        return 1 / (self.scale[1] or 1) if self.scale else 1


@dataclass(frozen=True)
class InputGroup:
    """Inputs represented by one value per row: a single numeric input, or all one-hot indicators of a column."""

    inputs: tuple[ModelInput, ...]

    @property
    def column(self) -> str:
        return self.inputs[0].column

    @property
    def values(self) -> list[str]:
        """The categories that have an indicator; empty for a numeric input."""
        return [feature.equals for feature in self.inputs if feature.equals is not None]

    def sql(self) -> str:
        """Return SQL for the numeric value, or for the 1-based index of the active indicator (0 if none)."""
        return (
            position(quote(self.column), self.values)
            if self.values
            else self.inputs[0].sql()
        )

    def vector_sql(self, element_type: str) -> str:
        """Return SQL for an array of all inputs in the group."""
        if len(self.inputs) <= MAX_LINEAR_SEARCH_VALUES:
            return array((feature.sql() for feature in self.inputs), element_type)
        # The leading element is a placeholder that is set when no indicator is active.
        levels = (
            [0, *((bit - feature.mean) * feature.slope for feature in self.inputs)]
            for bit in (0, 1)
        )
        off, on = (constant(level, f"array<{element_type}>") for level in levels)
        size = len(self.inputs)
        one_hot_sql = f"concat(slice({off}, 1, place), slice({on}, place + 1, 1), slice({off}, place + 2, {size}))"
        return f"transform(array({self.sql()}), place -> slice({one_hot_sql}, 2, {size}))[0]"


@dataclass(frozen=True)
class Encoding:
    """A fixed, ordered set of model inputs."""

    inputs: tuple[ModelInput, ...]

    @classmethod
    def of_numbers(cls, columns: Iterable[str]) -> "Encoding":
        return cls(tuple(ModelInput(column) for column in columns))

    @classmethod
    def of_indicators(
        cls, vocabulary: Vocabulary, drop_first: bool = False
    ) -> "Encoding":
        """Build a one-hot encoding with a 0/1 input per category. Null and unseen values encode as all zeros."""
        start = 1 if drop_first else 0
        return cls(
            tuple(
                ModelInput(c, equals=value)
                for c, values in vocabulary.items()
                for value in values[start:]
            )
        )

    @classmethod
    def of_codes(cls, columns: Iterable[str], vocabulary: Vocabulary) -> "Encoding":
        """Build a 0-based label encoding, null for unseen values. Columns not in the vocabulary pass through."""
        return cls(
            tuple(
                ModelInput(column, codes=vocabulary.get(column)) for column in columns
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoding":
        entries = json.loads(files.read_bytes(spark, f"{folder}/{_ENCODING_FILE}"))
        return cls(tuple(ModelInput(**fields) for fields in entries))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the encoding to ``folder`` as JSON, under a file name that table readers ignore."""
        entries = [asdict(feature) for feature in self.inputs]
        files.write_bytes(
            spark, f"{folder}/{_ENCODING_FILE}", json.dumps(entries).encode()
        )

    def __add__(self, other: "Encoding") -> "Encoding":
        return Encoding(self.inputs + other.inputs)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.inputs]

    @cached_property
    def fields(self) -> list[InputGroup]:
        groups = groupby(
            enumerate(self.inputs),
            lambda pair: pair[0] if pair[1].equals is None else pair[1].column,
        )
        return [
            InputGroup(tuple(feature for _, feature in group)) for _, group in groups
        ]

    @property
    def vocabulary(self) -> Vocabulary:
        """The categories of each label-encoded column."""
        return {
            feature.column: feature.codes
            for feature in self.inputs
            if feature.codes is not None
        }

    def reading(self, columns: Mapping[str, str]) -> "Encoding":
        """Return a copy with its source columns remapped according to ``columns``."""
        return Encoding(
            tuple(
                replace(f, column=columns.get(f.column, f.column)) for f in self.inputs
            )
        )

    def filling(self, column: str, fill_sql: str | None) -> "Encoding":
        """Return a copy that imputes nulls in a numeric column with a SQL expression."""
        return Encoding(
            tuple(
                replace(f, fill=fill_sql) if f.column == column else f
                for f in self.inputs
            )
        )

    def scaled(
        self, fit_on: DataFrame, names: Sequence[str] | None = None
    ) -> "Encoding":
        """Return a copy that standardizes the named inputs (all by default) using statistics from ``fit_on``.

        Uses the population standard deviation (1 for a constant input), whereas MLlib's scaler uses the sample one.
        """

        def should_scale(feature: ModelInput) -> bool:
            return names is None or feature.name in names

        unscaled = Encoding(
            tuple(
                replace(feature, scale=None)
                for feature in self.inputs
                if should_scale(feature)
            )
        )
        categorical_indices = [
            i for i, field in enumerate(unscaled.fields) if field.values
        ]
        stats = (
            fit_on.select(posexplode(unscaled.compact()))
            .where("col IS NOT NULL")
            .groupBy(
                "pos",
                when(col("pos").isin(categorical_indices), col("col").cast("int")),
            )
            .agg(
                F.count("*"),
                expr(
                    "if(min(col) = max(col), array(min(col), 1), array(avg(col), stddev_pop(col)))"
                ),
            )
            .collect()
        )
        n_rows = sum(
            count for i, _, count, _ in stats if [i] == categorical_indices[:1]
        )
        scale_by_key = {}
        for i, category_pos, count, scale in stats:
            if category_pos is None:
                scale_by_key[i, 1] = scale
            else:
                scale_by_key[i, category_pos] = [
                    count / n_rows,
                    math.sqrt(count * (n_rows - count)) / n_rows or 1.0,
                ]
        keys = (
            (i, offset + 1)
            for i, field in enumerate(unscaled.fields)
            for offset in range(len(field.inputs))
        )
        scales = (scale_by_key.get(key, [0.0, 1.0]) for key in keys)
        return Encoding(
            tuple(
                replace(f, scale=next(scales)) if should_scale(f) else f
                for f in self.inputs
            )
        )

    def vector(self, element_type: str = "double") -> Column:
        """Assemble all inputs into a single array column."""
        parts = [
            array([], element_type),
            *(field.vector_sql(element_type) for field in self.fields),
        ]
        return expr(f"concat({', '.join(parts)})")

    def compact(self) -> Column:
        """Return an array with one value per field, the format consumed by trainers and tree models."""
        return expr(array((field.sql() for field in self.fields), "double"))

    def categories(self, indicators_col: str = "indicators") -> dict[str, Column]:
        """Decode an unscaled one-hot array into categorical columns; null where a column has no active indicator."""
        columns, start = {}, 1
        for field in (field for field in self.fields if field.values):
            position_sql = f"int(array_position(slice({quote(indicators_col)}, {start}, {len(field.inputs)}), 1))"
            columns[field.column] = expr(
                f"get({constant(field.values, 'array<string>')}, {position_sql} - 1)"
            )
            start += len(field.inputs)
        return columns

    def has_values(self) -> Column:
        """Return a predicate that is true when every source column is non-null or can be imputed.

        The fill expression is checked first, since the value may have to be parsed from a string.
        """
        sources = dict.fromkeys(
            (feature.fill, f"{quote(feature.column)} IS NOT NULL")
            for feature in self.inputs
        )
        checks = (
            check if fill is None else f"(({is_finite_sql(fill)}) IS TRUE OR {check})"
            for fill, check in sources
        )
        return expr(" AND ".join(checks))

    def numbers(self) -> list[Column]:
        """Return the inputs that are not one-hot indicators, each aliased to its name."""
        return [
            expr(feature.sql()).alias(feature.name)
            for feature in self.inputs
            if feature.equals is None
        ]

    def indicators(self, name: str = "indicators") -> Column:
        """Return the one-hot indicators as a single 0/1 array, with their ``names`` in the column metadata."""
        indicators = Encoding(
            tuple(feature for feature in self.inputs if feature.equals is not None)
        )
        return indicators.vector("int").alias(
            name, metadata={"names": indicators.names}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Overwrite numeric and label-encoded columns, and replace one-hot source columns with appended indicators."""
        one_hot_cols = {
            feature.column for feature in self.inputs if feature.equals is not None
        }
        names = [
            *df.columns,
            *(feature.name for feature in self.inputs if feature.equals is not None),
        ]
        if len({name.lower() for name in names}) < len(names):
            raise ValueError(
                "Indicator names collide when case is ignored; take them as an array instead."
            )
        return df.withColumns(
            {feature.name: expr(feature.sql()) for feature in self.inputs}
        ).drop(*one_hot_cols)


def get_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` and non-null ``category``, in a single scan."""
    structs_sql = ", ".join(
        f"named_struct('column_name', {literal(c)}, 'category', {quote(c)})"
        for c in columns
    )
    return (
        df.selectExpr(f"inline(array({structs_sql}))")
        .where("category IS NOT NULL")
        .distinct()
    )


def build_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign 0-based codes to each column's distinct values in code point order. Scales to any cardinality."""
    ranked_df = add_row_numbers(
        materialize(get_distinct_values(df, columns)), ["column_name"], ["category"]
    )
    return ranked_df.selectExpr("column_name", "category", "int(row_no - 1) AS code")


def _as_vocabulary(values_df: DataFrame, columns: Sequence[str]) -> Vocabulary:
    vocabulary = {column: [] for column in columns}
    for column, value in sorted(values_df.select("column_name", "category").collect()):
        vocabulary[column].append(value)
    return vocabulary


def learn_vocabulary(df: DataFrame, columns: Sequence[str]) -> Vocabulary:
    """Collect each column's distinct non-null values in code point order, one per indicator in an encoded row."""
    return _as_vocabulary(get_distinct_values(df, columns), columns)


def unseen_columns(vocabulary: Vocabulary) -> Column:
    """Return an array naming the columns whose value is out of vocabulary."""
    unseen_exprs = (
        f"if({quote(c)} IS NOT NULL AND {position(quote(c), values)} = 0, {literal(c)}, NULL)"
        for c, values in vocabulary.items()
    )
    return array_compact(expr(array(unseen_exprs, "string")))


def label_encode(
    df: DataFrame, columns: Sequence[str], max_inlined_codes: int = MAX_INLINED_CODES
) -> DataFrame:
    """Replace each value with its 0-based rank in its column, via a join above ``max_inlined_codes`` categories."""
    values_df = materialize(get_distinct_values(df, columns))
    lookup_cols = [
        c
        for c, count in values_df.groupBy("column_name").count().collect()
        if count > max_inlined_codes
    ]
    inline_cols = [column for column in columns if column not in lookup_cols]
    for column in lookup_cols:
        categories_df = values_df.where(col("column_name") == column).selectExpr(
            "category AS _value"
        )
        codes_df = add_row_numbers(categories_df, [], ["_value"]).selectExpr(
            "_value", "int(row_no - 1) AS _code"
        )
        joined_df = lookup(
            df.withColumn("_value", col(quote(column))), codes_df, ["_value"], "left"
        )
        df = materialize(
            joined_df.withColumn(column, col("_code")).drop("_value", "_code")
        )
    return Encoding.of_codes(
        inline_cols,
        _as_vocabulary(
            values_df.where(col("column_name").isin(inline_cols)), inline_cols
        ),
    ).transform(df)


def standard_scale(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Standardize columns to z-scores, fitted on the non-missing values of ``fit_on`` (``df`` by default)."""
    numeric_df = coerce_numeric(df, columns)
    fit_df = numeric_df if fit_on is None else coerce_numeric(fit_on, columns)
    return Encoding.of_numbers(columns).scaled(fit_df).transform(numeric_df)


def one_hot_encode_with_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace categorical columns with a ``<column>_<value>`` indicator for each value in the vocabulary."""
    return Encoding.of_indicators(vocabulary).transform(df)


def one_hot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-hot encode categorical columns using the values observed in ``df``."""
    return one_hot_encode_with_vocabulary(df, learn_vocabulary(df, columns))


def one_hot_drop_first(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode like ``one_hot``, but drop each column's first category, which the others imply."""
    return Encoding.of_indicators(
        learn_vocabulary(df, columns), drop_first=True
    ).transform(df)


def align_columns(
    df: DataFrame, expected_cols: Sequence[str], fill_value: int | float = 0
) -> DataFrame:
    """Select exactly ``expected_cols`` in order, filling missing columns with ``fill_value``."""
    existing_cols = set(df.columns)
    return df.select(
        *(
            quote(c) if c in existing_cols else lit(fill_value).alias(c)
            for c in expected_cols
        )
    )


def add_interaction_terms(
    df: DataFrame, columns: Sequence[str], output_cols: Sequence[str] | None = None
) -> DataFrame:
    """Add the product ``<a>_<b>`` for each column pair, including squares, then select ``output_cols`` if given."""
    products = {
        f"{a}_{b}": expr(f"{quote(a)} * {quote(b)}")
        for a, b in combinations_with_replacement(columns, 2)
    }
    expanded_df = coerce_numeric(df, columns).withColumns(products)
    return (
        expanded_df
        if output_cols is None
        else expanded_df.select(*map(quote, output_cols))
    )
