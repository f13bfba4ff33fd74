"""Parsing and validation of CSV delivery lines against the declared schema."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import parse_decimal, parse_integer
from riskloom.operators.reshape import pushdown_barrier, unpivot_values
from riskloom.schemas import DELIVERY_FIELDS, DELIVERY_LINES_SCHEMA

STATUS_OK = "ok"
HEADER = ",".join(DELIVERY_FIELDS)

# All line splitting uses these patterns. A field is quoted if its opening quote is closed immediately before a comma
# or the end of the line. Any other field extends to the next comma, including stray quotes. Spark's CSV parser is
# unsuitable: it fails the whole job on a line with too many fields, parses "NaN" as a number and rejects padded ones.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"

# Each type can hold all values of the types before it.
_WIDENING_TYPES = ["int", "bigint", "double", "string"]


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` struct with the line's ten string fields, converting empty fields to null.

    The struct is null unless the line has exactly ten fields.
    """
    text = F.col("line_text")
    split_lines = lines.withColumn(
        "parts",
        pushdown_barrier(
            F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD_PATTERN))
        ),
    )
    fields = F.struct(
        *[
            _unquote_field(F.get("parts", index)).alias(name)
            for index, name in enumerate(DELIVERY_FIELDS)
        ]
    )
    has_expected_count = F.size("parts") == len(DELIVERY_FIELDS)
    return split_lines.withColumn(
        "fields", pushdown_barrier(F.when(has_expected_count, fields))
    ).drop("parts")


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z")
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def _parse_number(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return text
    return parse_decimal(text) if dtype == "double" else parse_integer(text, dtype)


def validate_records(lines: DataFrame) -> DataFrame:
    """Validate each ``line_text``, adding its status (blank, field_count, bad_number or ok) and typed fields if ok."""
    fields, record = F.col("fields"), F.col("record")
    typed_fields = F.struct(
        *[
            _parse_number(fields[name], dtype).alias(name)
            for name, dtype in DELIVERY_FIELDS.items()
        ]
    )
    numeric_columns = [
        name for name, dtype in DELIVERY_FIELDS.items() if dtype != "string"
    ]
    has_bad_number = reduce(
        operator.or_,
        [fields[name].isNotNull() & record[name].isNull() for name in numeric_columns],
    )
    status = (
        F.when(F.coalesce(F.trim("line_text"), F.lit("")) == "", "blank")
        .when(fields.isNull(), "field_count")
        .when(has_bad_number, "bad_number")
        .otherwise(STATUS_OK)
    )
    validated_lines = (
        _with_fields(lines)
        .withColumn("record", pushdown_barrier(typed_fields))
        .withColumn("status", status)
    )
    is_accepted = F.col("status") == STATUS_OK
    values = {name: F.when(is_accepted, record[name]) for name in DELIVERY_FIELDS}
    return validated_lines.withColumns(values).drop("fields", "record")


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's header (line 1) from the numbered lines."""
    return lines.filter(F.col("line_no") != 1)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Drop the headers from numbered lines and apply ``validate_records`` to the rest."""
    return validate_records(drop_headers(lines))


def get_accepted_records(validated_lines: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return validated_lines.filter(F.col("status") == STATUS_OK).drop(
        "status", "line_text"
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the file, line number, text and reason needed to fix them."""
    return validated_lines.filter(F.col("status") != STATUS_OK).select(
        *DELIVERY_LINES_SCHEMA, F.col("status").alias("reason")
    )


def nullify_accepted_text(validated_lines: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for accepted lines, which halves the storage needed."""
    return validated_lines.withColumn(
        "line_text", F.when(F.col("status") != STATUS_OK, F.col("line_text"))
    )


def find_header_mismatches(lines: DataFrame) -> DataFrame:
    """Return the name and header of files whose header is missing or does not list the declared columns in order."""
    first_line = F.when(F.col("line_no") == 1, F.col("line_text"))
    # Deduplicate first so that the pass over all lines remains a hash aggregation.
    candidates = lines.select("file_name", first_line.alias("line_text")).distinct()
    headers = _with_fields(
        candidates.groupBy("file_name").agg(F.max("line_text").alias("line_text"))
    )
    expected_header = F.struct(*map(F.lit, DELIVERY_FIELDS))
    return headers.filter(~F.col("fields").eqNullSafe(expected_header)).select(
        "file_name", F.col("line_text").alias("header")
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, and check that it fits the declared type.

    Each value is ranked by the narrowest type that fits it, so a column's type is a plain ``max`` over the file.
    """
    fields = F.col("fields")
    well_formed_lines = _with_fields(drop_headers(lines)).filter(fields.isNotNull())
    ranks = well_formed_lines.select(
        "file_name",
        unpivot_values(
            {name: _type_rank(fields[name]) for name in DELIVERY_FIELDS},
            "column_name",
            "rank",
        ),
    )
    max_ranks = ranks.groupBy("file_name", "column_name").agg(
        F.count("rank").alias("n_values"), F.max("rank").alias("rank")
    )
    declared_rank = F.map_from_arrays(
        F.lit(list(DELIVERY_FIELDS)),
        F.lit([_WIDENING_TYPES.index(dtype) for dtype in DELIVERY_FIELDS.values()]),
    )
    return max_ranks.select(
        "file_name",
        "column_name",
        "n_values",
        F.coalesce(F.get(F.lit(_WIDENING_TYPES), F.col("rank")), F.lit("string")).alias(
            "inferred_type"
        ),
        F.coalesce(
            F.col("rank") <= declared_rank[F.col("column_name")], F.lit(True)
        ).alias("fits_schema"),
    )


def _type_rank(text: Column) -> Column:
    integer_value = parse_integer(text, "bigint")
    return F.coalesce(
        (~integer_value.between(-(2**31), 2**31 - 1)).cast("int"),
        F.when(parse_decimal(text).isNotNull(), _WIDENING_TYPES.index("double")),
        F.when(text.isNotNull(), _WIDENING_TYPES.index("string")),
    )
