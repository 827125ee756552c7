"""Common table expressions (CTEs) shared by the reference SQL of several queries."""

from forecourt.functions.text import MISSING_MARKERS
from forecourt.schemas import FIELDS

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
WHITESPACE_PATTERN = r"[\x09-\x0D\x{85}\p{Z}]"


def null_if_missing_sql(column: str) -> str:
    """Return a SQL expression that replaces missing-value markers in a column with null."""
    return f"CASE WHEN {column} NOT IN ({_MISSING_MARKERS_SQL}) THEN {column} END"


def _render_per_field(template: str, field_names=FIELDS) -> str:
    return ", ".join(
        template.replace("@name", n).replace("@label", FIELDS[n]) for n in field_names
    )


_INTEGER_FIELDS = ("year", "month", "quantity")
_UNQUOTED_FIELDS_SQL = """list_transform(
    regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)"""

# Defines ``raw``: the CSV records parsed from the landed files.
CSV_ROWS_SQL = rf"""
texts AS (
    SELECT file_id, feed, landed_at,
           regexp_extract_all(
               regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\n])+') AS r
    FROM landed_files),
lines AS (
    SELECT * EXCLUDE (r), regexp_replace(unnest(r), '\r$', '') AS record,
           generate_subscripts(r, 1) AS line_no
    FROM texts),
records AS (
    SELECT *, {_UNQUOTED_FIELDS_SQL} AS cells FROM lines WHERE NOT regexp_full_match(record, '[ \t]*')),
bound AS (
    SELECT *, first_value(cells) OVER in_file AS header FROM records
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1),
raw AS (
    SELECT file_id AS load_id, line_no, feed, landed_at AS ingested_at, header, cells,
           len(cells) > len(header) AS too_many_fields,
           {_render_per_field("cells[list_position(header, '@label')] AS @name")}
    FROM bound)"""

_FULL_HEADER_SQL = f"{list(FIELDS.values())} AS header, false AS too_many_fields"


def raw_rows_sql(query: str) -> str:
    """Build the ``raw`` CTE from a query with the five string fields, as if from a valid CSV."""
    return f"raw AS (SELECT *, {_FULL_HEADER_SQL} FROM ({query}))"


_TRIMMED_FIELDS_SQL = _render_per_field(
    f"regexp_replace(sent_@name, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS bare_@name"
)
_TYPED_INTEGERS_SQL = _render_per_field(
    r"""CASE WHEN regexp_full_match(bare_@name, '[+-]?[0-9]+(\.0+)?')
        THEN try_cast(split_part(bare_@name, '.', 1) AS BIGINT) END AS @name""",
    _INTEGER_FIELDS,
)
_INTEGER_ERRORS_SQL = _render_per_field(
    r"""CASE WHEN sent_@name IS NULL THEN 'Input should be a finite number'
        WHEN regexp_full_match(bare_@name, '[+-]?[0-9]+\.[0-9]*[1-9][0-9]*')
        THEN 'Input should be a valid integer, got a number with a fractional part'
        WHEN @name IS NULL
        THEN 'Input should be a valid integer, unable to parse string as an integer'
        WHEN '@label' = 'Quantity' AND @name < 0 THEN 'Input should be greater than or equal to 0'
        END AS @name_error""",
    _INTEGER_FIELDS,
)
_ERROR_REASONS_SQL = _render_per_field(
    "'@label: ' || if(list_contains(header, '@label'), @name_error, 'Field required')"
)

# Defines ``judged`` (``raw`` with validation errors) and splits it into ``valid`` and ``rejects``.
VALIDATION_SQL = rf"""
sent AS (
    SELECT * EXCLUDE ({_render_per_field("@name")}), strftime(ingested_at, '%Y%m%d') AS ingestion_date,
           {_render_per_field(null_if_missing_sql("@name") + " AS sent_@name")}
    FROM raw),
trimmed AS (SELECT *, {_TRIMMED_FIELDS_SQL} FROM sent),
typed AS (
    SELECT *, {_TYPED_INTEGERS_SQL}, bare_make AS make,
           CASE WHEN regexp_full_match(
                    bare_pct, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(bare_pct AS DOUBLE))
                THEN try_cast(bare_pct AS DOUBLE) END AS pct
    FROM trimmed),
checked AS (
    SELECT *, {_INTEGER_ERRORS_SQL},
           CASE WHEN make IS NULL THEN 'Input should be a valid string'
                WHEN make = '' THEN 'Value error, Manufacturer name cannot be empty.'
                END AS make_error,
           CASE WHEN sent_pct IS NOT NULL AND pct IS NULL
                THEN 'Input should be a valid number, unable to parse string as a number'
                END AS pct_error
    FROM typed),
judged AS (
    SELECT *, if(too_many_fields, 'Row: Too many fields', concat_ws('; ', {_ERROR_REASONS_SQL})) AS errors
    FROM checked),
valid AS (SELECT * FROM judged WHERE errors = ''),
rejects AS (SELECT * FROM judged WHERE errors <> '')"""

VALIDATED_FEED_SQL = f"{raw_rows_sql('SELECT * FROM feed_rows')}, {VALIDATION_SQL}"
VALIDATED_FILES_SQL = f"{CSV_ROWS_SQL}, {VALIDATION_SQL}"

VALIDATION_COUNTS_SQL = """
count(*) FILTER (errors = '') AS valid,
count(*) FILTER (errors <> '') AS quarantined,
coalesce(sum(quantity) FILTER (errors = ''), 0)::BIGINT AS valid_units"""

# Defines ``keyed`` (bronze rows with their serving keys) and ``winners`` (the latest row per key).
LATEST_SERVING_ROWS_SQL = """
keyed AS (
    SELECT make AS manufacturer, year || '-' || lpad(month::VARCHAR, 2, '0') AS year_month,
           quantity, pct AS market_share_pct, ingested_at
    FROM bronze_rows),
winners AS (
    SELECT * EXCLUDE (ingested_at) FROM keyed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY manufacturer, year_month
        ORDER BY ingested_at DESC, quantity DESC, market_share_pct DESC NULLS LAST))"""

# Defines ``figures``: the latest quantity per brand-month, excluding out-of-range dates.
MONTHLY_FIGURES_SQL = """
figures AS (
    SELECT make, year, month, year * 12 + month AS period, quantity FROM bronze_rows
    WHERE year BETWEEN 2007 AND 2027 AND month BETWEEN 1 AND 12
    QUALIFY 1 = row_number() OVER (
        PARTITION BY make, year, month ORDER BY ingested_at DESC, quantity DESC))"""

# Defines ``brand_years`` and ``concentration``: the yearly gold aggregates.
BRAND_YEARS_SQL = """
yearly AS (
    SELECT year, make, sum(quantity)::BIGINT AS total_units,
           round(sum(pct) * 100) / 100 + 0.0 AS total_market_share
    FROM bronze_rows GROUP BY ALL),
brand_years AS (
    SELECT y.*, p.total_units AS prev_year_units,
           round((y.total_units - p.total_units) / nullif(p.total_units, 0) * 100 * 100) / 100 + 0.0
               AS yoy_growth_pct,
           rank() OVER (PARTITION BY y.year ORDER BY y.total_units DESC) AS ranking,
           min(y.year) OVER (PARTITION BY y.make) AS entry_year,
           y.total_units / nullif(sum(y.total_units) OVER (PARTITION BY y.year), 0) * 100
               AS market_share_pct
    FROM yearly y LEFT JOIN yearly p ON p.make = y.make AND p.year = y.year::HUGEINT - 1),
concentration AS (
    SELECT year, count(*) AS total_brands,
           round(sum(market_share_pct * market_share_pct) * 100) / 100 AS hhi_index,
           round(max(market_share_pct) * 100) / 100 AS top_brand_share_pct
    FROM brand_years GROUP BY ALL)"""
