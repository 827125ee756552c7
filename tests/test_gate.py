"""Test row-level validation in the quality gate. The invalid values are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from forecourt.functions.text import MISSING_MARKERS, WHITE_SPACE
from forecourt.operators import gate, quality
from forecourt.runtime.session import override_conf
from forecourt.schemas import FIELDS
from tests.support import feed, get_executed_plan, rows

NOT_FINITE_ERROR = "Input should be a finite number"
FRACTIONAL_INT_ERROR = (
    "Input should be a valid integer, got a number with a fractional part"
)
INT_PARSING_ERROR = (
    "Input should be a valid integer, unable to parse string as an integer"
)
NEGATIVE_QUANTITY_ERROR = "Quantity: Input should be greater than or equal to 0"
MISSING_MAKE_ERROR = "Make: Input should be a valid string"
BLANK_MAKE_ERROR = "Make: Value error, Manufacturer name cannot be empty."
PCT_PARSING_ERROR = (
    "Pct: Input should be a valid number, unable to parse string as a number"
)


def build_raw_row(**overrides):
    defaults = {
        "year": "2016",
        "month": "1",
        "make": "Alpha",
        "quantity": "5",
        "pct": "1.0",
    }
    return tuple((defaults | overrides).values())


def get_validation_results(spark, lines, column="validation_errors", rules=()):
    validated_df = gate.validate_rows(feed(spark, lines), rules)
    return [value for _, value in rows(validated_df, "line_no", column)]


@pytest.mark.parametrize("ansi", [True, False])
def test_invalid_values_produce_exact_error_messages(spark, ansi):
    cases = {
        build_raw_row(): "",
        build_raw_row(month="13", pct="-3.0"): "",
        build_raw_row(quantity="0", pct=None): "",
        build_raw_row(make=""): MISSING_MAKE_ERROR,
        build_raw_row(make=" \t"): BLANK_MAKE_ERROR,
        build_raw_row(quantity="-150"): NEGATIVE_QUANTITY_ERROR,
        build_raw_row(quantity="-1.0"): NEGATIVE_QUANTITY_ERROR,
        build_raw_row(quantity="-1.5"): f"Quantity: {FRACTIONAL_INT_ERROR}",
        build_raw_row(month=" 1.050 "): f"Month: {FRACTIONAL_INT_ERROR}",
        build_raw_row(
            year=None, quantity="-1"
        ): f"Year: {NOT_FINITE_ERROR}; {NEGATIVE_QUANTITY_ERROR}",
        ("x", "", None, "y", "z"): (
            f"Year: {INT_PARSING_ERROR}; Month: {NOT_FINITE_ERROR}; {MISSING_MAKE_ERROR}; "
            f"Quantity: {INT_PARSING_ERROR}; {PCT_PARSING_ERROR}"
        ),
    }
    for text in [
        " ",
        "abc",
        "1.",
        ".5",
        "1e3",
        "1 2",
        "1_000",
        "--1",
        "\u0663",
        str(2**63),
        " NA",
    ]:
        cases[build_raw_row(quantity=text)] = f"Quantity: {INT_PARSING_ERROR}"
    for text in [
        " ",
        "high",
        ".",
        "1d",
        "1f",
        "12,5",
        "5%",
        "inf",
        "1e999",
        "0x1p3",
        "1e",
        " nan",
    ]:
        cases[build_raw_row(pct=text)] = PCT_PARSING_ERROR
    with override_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert get_validation_results(spark, cases) == list(cases.values())


def test_parses_unusual_numeric_formats(spark):
    integers = {
        "12.0": 12,
        "+12": 12,
        "007": 7,
        "-0": 0,
        "\u3000 3\n": 3,
        "0" * 40 + "1": 1,
    }
    integers |= {str(limit): limit for limit in (2**63 - 1, -(2**63))}
    assert get_validation_results(
        spark, [build_raw_row(year=text) for text in integers], "year"
    ) == [*integers.values()]
    shares = {
        ".5": 0.5,
        "5.": 5.0,
        "1.5E+0": 1.5,
        "\u00a0-2e-1": -0.2,
        "1e-999": 0.0,
        "NaN": None,
    }
    assert get_validation_results(
        spark, [build_raw_row(pct=text) for text in shares], "pct"
    ) == [*shares.values()]


def test_numeric_parsing_matches_python_for_short_strings(spark):
    def try_parse(parser, text):
        try:
            return parser(text)
        except ValueError:
            return None

    def parse_integer(text):
        digits, point, fraction = text.strip().partition(".")
        is_integer = not point or (set(fraction) == {"0"} and not digits.endswith(" "))
        return int(digits) if is_integer else None

    texts = [
        "".join(chars) for n in range(1, 6) for chars in product("07.-e d", repeat=n)
    ]
    validated_df = gate.validate_rows(
        feed(spark, [build_raw_row(year=text, pct=text) for text in texts])
    )
    parsed_values = [row[1:] for row in rows(validated_df, "line_no", "year", "pct")]
    assert parsed_values == [
        (try_parse(parse_integer, text), try_parse(float, text)) for text in texts
    ]


def test_missing_value_markers_require_exact_match(spark):
    assert set(
        get_validation_results(
            spark, [build_raw_row(make=marker) for marker in MISSING_MARKERS]
        )
    ) == {MISSING_MAKE_ERROR}
    assert get_validation_results(
        spark, [build_raw_row(make=" NA"), build_raw_row(make="Null")], "make"
    ) == ["NA", "Null"]


def test_trims_only_leading_and_trailing_unicode_whitespace(spark):
    makes = [f"{WHITE_SPACE}A  b{WHITE_SPACE}", "\u200bA", "\U0001f697 "]
    expected = ["A  b", "\u200bA", "\U0001f697"]
    assert (
        get_validation_results(
            spark, [build_raw_row(make=make) for make in makes], "make"
        )
        == expected
    )
    assert get_validation_results(
        spark, [build_raw_row(month=f"{WHITE_SPACE}4{WHITE_SPACE}")], "month"
    ) == [4]


def test_validates_long_values_without_truncation(spark):
    length = 1_000_000
    lines = [
        build_raw_row(year=" " * length + "7"),
        build_raw_row(pct="1" * length + "x"),
        build_raw_row(make=" " * length),
    ]
    assert get_validation_results(spark, lines) == [
        "",
        PCT_PARSING_ERROR,
        BLANK_MAKE_ERROR,
    ]


def test_splits_valid_and_rejected_rows_and_preserves_rejected_raw_values(spark):
    lines = [build_raw_row(make=" Beta ")] * 12 + [
        build_raw_row(make="N/A"),
        build_raw_row(make=" Ghost", quantity="-150.0"),
    ]
    validated_df = gate.validate_rows(feed(spark, lines))
    assert rows(gate.count_validation_results(validated_df)) == [(14, 12, 2)]
    assert (
        rows(gate.get_valid_rows(validated_df), *FIELDS)
        == [(2016, 1, "Beta", 5, 1.0)] * 12
    )
    assert rows(gate.get_rejected_rows(validated_df), "make", "quantity") == [
        (None, "5"),
        (" Ghost", "-150.0"),
    ]
    assert rows(quality.daily_metrics(gate.get_rejected_rows(validated_df))) == [
        ("20240301", 2, 1, 1, 0, 0)
    ]


def test_custom_rules_apply_only_to_fields_passing_builtin_checks(spark):
    lines = [
        build_raw_row(year="2007", pct=""),
        build_raw_row(month="13", pct="101"),
        build_raw_row(year="x", month="0"),
    ]
    assert get_validation_results(spark, lines, rules=gate.RANGE_RULES) == [
        "",
        "Month: Out of range; Pct: Out of range",
        f"Year: {INT_PARSING_ERROR}; Month: Out of range",
    ]
    passes_regular_checks = get_validation_results(
        spark, lines, "passes_regular_checks", gate.RANGE_RULES
    )
    assert passes_regular_checks == [True, True, False]


def test_reports_first_failed_rule_per_field(spark):
    rules = [
        gate.ValidationRule("Quantity", F.col("quantity") < 100, "Too many"),
        gate.ValidationRule("Quantity", "quantity % 2 = 0", "Odd"),
    ]
    lines = [build_raw_row(quantity=text) for text in ("4", "5", "101", "-1")]
    expected = ["", "Quantity: Odd", "Quantity: Too many", NEGATIVE_QUANTITY_ERROR]
    assert get_validation_results(spark, lines, rules=rules) == expected


def test_rule_rejects_unknown_field():
    with pytest.raises(ValueError, match="Colour"):
        gate.ValidationRule("Colour", "true", "Unknown")


def test_validation_plan_has_no_shuffle_or_duplicate_parsing(spark):
    raw_df = spark.range(3).select(
        *[F.col("id").cast("string").alias(name) for name in FIELDS]
    )
    plan = get_executed_plan(gate.validate_rows(raw_df).filter(gate.is_valid()))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 4
