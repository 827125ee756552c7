"""Data quality gate: parse raw fields and record all validation errors for each invalid row.

Validation is a projection, so it needs no shuffle and works on both batch and streaming input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import DEFAULT_YEARS, to_date_key
from forecourt.functions.numbers import (
    has_fraction,
    is_finite,
    parse_decimal,
    parse_integer,
)
from forecourt.functions.text import null_if_missing, strip
from forecourt.schemas import FIELDS, RAW_RECORD

# Validation error messages. Quarantined rows and the reports on them rely on these exact strings.
TOO_MANY_FIELDS = "Row: Too many fields"
COLUMN_ABSENT = "Field required"
INTEGER_MISSING = "Input should be a finite number"
INTEGER_FRACTIONAL = (
    "Input should be a valid integer, got a number with a fractional part"
)
INTEGER_UNREADABLE = (
    "Input should be a valid integer, unable to parse string as an integer"
)
QUANTITY_NEGATIVE = "Input should be greater than or equal to 0"
MAKE_MISSING = "Input should be a valid string"
MAKE_BLANK = "Value error, Manufacturer name cannot be empty."
NUMBER_INVALID = "Input should be a valid number"
NUMBER_UNREADABLE = "Input should be a valid number, unable to parse string as a number"

REASON_SEPARATOR = "; "
FIELD_SEPARATOR = ": "


@dataclass(frozen=True)
class ValidationRule:
    """A custom check on a field, applied only if the field passes its built-in check.

    ``condition`` is a Column or SQL expression over the typed columns. As with a SQL constraint,
    it is violated only when it is false, not when it is null.
    """

    field: str
    condition: Column | str
    message: str

    def __post_init__(self) -> None:
        if self.field not in FIELDS.values():
            raise ValueError(
                f"{self.field!r} is not one of {', '.join(FIELDS.values())}"
            )

    def is_broken(self) -> Column:
        """Return a predicate that is true when a typed row violates the rule."""
        return ~(
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )


RANGE_RULES = (
    ValidationRule(
        "Year",
        f"year BETWEEN {DEFAULT_YEARS[0]} AND {DEFAULT_YEARS[-1]}",
        "Out of range",
    ),
    ValidationRule("Month", "month BETWEEN 1 AND 12", "Out of range"),
    ValidationRule("Pct", "pct BETWEEN 0 AND 100", "Out of range"),
)


def validate_rows(raw_df: DataFrame, rules: Sequence[ValidationRule] = ()) -> DataFrame:
    """Parse and validate the five string fields of each row. Other columns pass through.

    In the result the fields are typed, and the ``sent`` struct keeps their raw strings.
    ``validation_errors`` is empty for a valid row, and ``passes_regular_checks`` says whether the
    row would be valid without ``rules``. Rows from CSV files are also checked for
    ``too_many_fields`` and ``absent_fields``, and only rejected rows keep ``header`` and ``fields``.
    """
    is_csv = "absent_fields" in raw_df.columns
    raw_values = F.struct(
        *[null_if_missing(F.col(name)).alias(name) for name in FIELDS]
    )
    parsed_values = F.struct(
        parse_integer(F.col("sent.year")).alias("year"),
        parse_integer(F.col("sent.month")).alias("month"),
        strip(F.col("sent.make")).alias("make"),
        parse_integer(F.col("sent.quantity")).alias("quantity"),
        parse_decimal(F.col("sent.pct")).alias("pct"),
    )
    # The single-element generator blocks predicate pushdown below the parsing step, where later
    # filters would re-evaluate the regexes for every reference to a parsed value.
    typed_df = (
        raw_df.withColumn("sent", raw_values)
        .drop(*FIELDS)
        .select("*", F.inline(F.array(parsed_values)))
    )

    builtin_errors = _build_field_errors()
    if is_csv:
        builtin_errors = {
            name: F.when(
                F.array_contains("absent_fields", name), COLUMN_ABSENT
            ).otherwise(message)
            for name, message in builtin_errors.items()
        }
    field_errors = []
    for name, label in FIELDS.items():
        rule_errors = [
            F.when(rule.is_broken(), rule.message)
            for rule in rules
            if rule.field == label
        ]
        field_errors.append(
            F.concat(
                F.lit(label + FIELD_SEPARATOR),
                F.coalesce(builtin_errors[name], *rule_errors),
            )
        )

    errors = F.concat_ws(REASON_SEPARATOR, *field_errors)
    passes_builtin = F.coalesce(*builtin_errors.values()).isNull()
    if is_csv:
        errors = F.when(F.col("too_many_fields"), TOO_MANY_FIELDS).otherwise(errors)
        passes_builtin &= ~F.col("too_many_fields")
    validated_df = typed_df.withColumns(
        {"validation_errors": errors, "passes_regular_checks": passes_builtin}
    )
    dead_letter_cols = {
        name: F.when(~is_valid(), F.col(name))
        for name in _get_record_level_columns(raw_df)
    }
    return validated_df.withColumns(dead_letter_cols).drop(
        "absent_fields", "too_many_fields"
    )


def _get_record_level_columns(df: DataFrame) -> list[str]:
    return [name for name in RAW_RECORD.names if name in df.columns]


def _build_field_errors() -> dict[str, Column]:
    """Map each field to the error message of its built-in check, which is null if it passes."""
    make = F.col("make")
    is_invalid_pct = F.col("sent.pct").isNotNull() & ~is_finite(
        F.col("pct")
    ).eqNullSafe(True)
    return {
        "year": _build_integer_error("year"),
        "month": _build_integer_error("month"),
        "make": F.when(make.isNull(), MAKE_MISSING).when(make == "", MAKE_BLANK),
        "quantity": F.when(F.col("quantity") < 0, QUANTITY_NEGATIVE).otherwise(
            _build_integer_error("quantity")
        ),
        "pct": F.when(is_invalid_pct, NUMBER_UNREADABLE),
    }


def _build_integer_error(name: str) -> Column:
    raw_value = F.col("sent")[name]
    return (
        F.when(F.col(name).isNotNull(), None)
        .when(raw_value.isNull(), INTEGER_MISSING)
        .when(has_fraction(raw_value), INTEGER_FRACTIONAL)
        .otherwise(INTEGER_UNREADABLE)
    )


def is_valid() -> Column:
    """Return a predicate that is true for rows with no validation errors."""
    return F.col("validation_errors") == ""


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows with typed fields, in the bronze schema."""
    return validated_df.filter(is_valid()).select(
        *FIELDS, *_get_lineage_columns(validated_df)
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and errors, in the quarantine schema."""
    metadata_cols = [
        *_get_lineage_columns(validated_df),
        *_get_record_level_columns(validated_df),
    ]
    return validated_df.filter(~is_valid()).select(
        "sent.*", "validation_errors", *metadata_cols
    )


def _get_lineage_columns(validated_df: DataFrame) -> list[Column | str]:
    optional_cols = [
        name for name in ("load_id", "line_no") if name in validated_df.columns
    ]
    return [
        "ingested_at",
        to_date_key(F.col("ingested_at")).alias("ingestion_date"),
        *optional_cols,
    ]


def count_validation_results(validated_df: DataFrame) -> DataFrame:
    """Return one row with the ``processed``, ``valid`` and ``quarantined`` row counts."""
    return validated_df.select(is_valid().alias("is_valid")).agg(
        F.count("*").alias("processed"),
        F.count_if("is_valid").alias("valid"),
        F.count_if(~F.col("is_valid")).alias("quarantined"),
    )
