"""The payloads in this module, including the malformed ones, are synthetic test data."""

import json
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.operators.validation import parse_json_records, validate_records
from tests.helpers import (
    assert_rows,
    collect_column,
    make_indexed_df,
    get_physical_plan,
)

TYPES = {"plan": "string", "months": "int", "fee": "double"}

EDGE_CASES = [
    None,
    "",
    "null",
    "3",
    '"text"',
    "{}",
    '{"plan": "a", "months": 3, "fee": 1.5}',
    ' \n{"fee": "-1e2 ", "months": "3.0", "plan": ""} ',
    '{"plan": "a", "months": 3, "fee": 1.5',
    '{"plan": "a", "months": 3, "fee": 1.5,}',
    '{"plan": "a", "months": 3, "fee": 1.5} x',
    '{"plan": "a", "months": 3, "fee": 1.5}]',
    '{"plan": "a", "months": 3, "fee": 1.5},{"_checksum": "0"}]',
    '{"plan": "a", "months": 3, "fee": 1.5}{}',
    '[{"plan": "a", "months": 3, "fee": 1.5}]',
    '{"inner": {"plan": "a", "months": 3, "fee": 1.5}}',
    "{'plan': 'a', 'months': 3, 'fee': 1.5}",
    '{"plan": "a", "months": 3, "fee": NaN}',
    '{"plan": "a", "months": 3, "fee": [Infinity]}',
    '{"fee": [NaN], "plan": "a", "months": 3, "fee": 1}',
    '{}], "items": [{}, {"plan": "a", "months": 3, "fee": 1}',
    '{"PLAN": "a", "months": 3.5, "fee": 1e999}',
    '{"plan": 1e999, "months": 2147483648, "fee": true}',
    '{"plan": "1", "months": -2147483648, "fee": [1]}',
    '{"plan": "true", "months": 2147483647, "fee": "12d"}',
    '{"plan": "{\\"a\\": 1}", "months": 1e2, "fee": 123456789012345678901234567890}',
    '{"plan": 1, "plan": "last", "months": 3, "months": null, "fee": 1, "x": {"k": 1, "k": 2}}',
    '{"plan": {"k": 1, "k": 2}, "months": 3, "fee": 1}',
    '{"pl\\u0061n": "\\ud83d\\ude00|1", "months": 3, "fee": 1, "_checksum": [5]}',
]


def reference_validate(payload: str | None) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        record = None
    if not isinstance(record, dict):
        return False, ["payload"], None, None, None

    def parse_number(value):
        is_numeric_string = isinstance(value, str) and re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.A
        )
        return (
            float(value)
            if (is_numeric_string or type(value) in (int, float))
            and math.isfinite(float(value))
            else None
        )

    plan = record.get("plan")
    months = parse_number(record.get("months"))
    fee = parse_number(record.get("fee"))
    is_int32 = months is not None and months.is_integer() and -(2**31) <= months < 2**31
    values = (
        plan if isinstance(plan, str) else None,
        int(months) if is_int32 else None,
        fee,
    )
    errors = [name for name, value in zip(TYPES, values) if value is None]
    return not errors, errors, *values


def assert_matches_reference(spark, payloads):
    validated_df = validate_records(
        make_indexed_df(spark, "payload string", payloads), "payload", TYPES
    )
    assert_rows(
        validated_df,
        [(n, *reference_validate(payload)) for n, payload in enumerate(payloads)],
    )


def test_edge_cases(spark):
    assert_matches_reference(spark, EDGE_CASES)


SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.text("01.-e t[", max_size=4)
)
VALUES = (
    SCALARS | st.lists(SCALARS, max_size=1) | st.dictionaries(st.just("plan"), SCALARS)
)
RECORDS = st.fixed_dictionaries(
    {}, optional=dict.fromkeys([*TYPES, "extra"], VALUES)
).map(json.dumps)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(RECORDS, min_size=60, max_size=60))
def test_generated_records(spark, payloads):
    assert_matches_reference(spark, payloads)


def test_filter_does_not_reparse_json(spark):
    validated_df = validate_records(
        make_indexed_df(spark, "payload string", ["{}"]), "payload", TYPES
    )
    assert get_physical_plan(validated_df.where("is_valid AND fee > 0")).count(
        "from_json"
    ) == get_physical_plan(validated_df).count("from_json")


def test_parses_records_into_typed_columns(spark):
    parsed_df = parse_json_records(
        make_indexed_df(spark, "payload string", ['{"fee": [], "months": 3}', "[]"]),
        "payload",
        TYPES,
    )
    assert collect_column(parsed_df, "months") == [3, None]
    assert collect_column(parsed_df, "is_object") == [True, False]
