"""Read and write the CSV dialect of raw field data and published tables: a header, doubled quotes and NA for null."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv, lit, replace, trim
from pyspark.sql.types import StructField, StructType

from coppice.sources.records import CsvFiles
from coppice.sources.schemas import DOUBLE, TEXT, SchemaError

# Leading and trailing spaces and carriage returns are significant, so values are not trimmed.
DIALECT = {
    "header": True,
    "nullValue": "NA",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Most other tools cannot split a file with multiline values, so keep files small.
ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, overwriting any existing output."""
    df.write.options(**DIALECT, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, single_lines: bool = False
) -> DataFrame:
    """Read the columns in ``schema`` by header name, regardless of order and case. Other columns are ignored.

    Empty strings, NA and NaN become null. The read fails on a missing column, mismatched file headers
    or a value that cannot be parsed as its declared type.

    Files are split across tasks even if they have multiline values; see :mod:`coppice.sources.records`. A quote inside
    an unquoted value is read literally. If ``single_lines`` is set, a line break in a value also fails the read.
    """
    files = CsvFiles(spark, path)
    if single_lines and not files.single_lines:
        raise SchemaError(
            f"{path} was declared to have single lines, but a quoted value spans lines"
        )
    first_line = files.header()
    header = [name or DIALECT["nullValue"] for name in next(csv.reader([first_line]))]
    declared_types = {field.name.lower(): field.dataType for field in schema}
    missing_columns = declared_types.keys() - {name.lower() for name in header}
    if missing_columns:
        raise SchemaError(
            f"{path} lacks the columns {', '.join(sorted(missing_columns))}"
        )

    file_schema = StructType(
        [StructField(name, declared_types.get(name.lower(), TEXT)) for name in header]
    )
    options = {name: str(value) for name, value in DIALECT.items()} | {
        "mode": "FAILFAST"
    }
    uses_crlf = first_line.endswith("\r")
    if files.single_lines:
        df = spark.read.options(**options).csv(
            path, file_schema, lineSep=None if uses_crlf else "\n"
        )
    else:
        record = expr(r"trim(TRAILING '\r' FROM record)" if uses_crlf else "record")
        df = _parse_records(
            files.records().filter(trim(record) != ""), record, file_schema, options
        )
    return df.select([_blanks_to_null(field) for field in schema])


def _parse_records(
    df: DataFrame, record: Column, schema: StructType, options: dict[str, str]
) -> DataFrame:
    """Parse CSV records, temporarily escaping U+FFFF because ``from_csv`` treats it as the end of a record."""
    escapes = [(lit("\ufffe"), lit("\ufffe0")), (lit("\uffff"), lit("\ufffe1"))]
    for raw, escaped in escapes:
        record = replace(record, raw, escaped)

    def extract_field(field: StructField) -> Column:
        parsed = col("row").getField(field.name)
        for raw, escaped in reversed(escapes) if field.dataType == TEXT else ():
            parsed = replace(parsed, escaped, raw)
        return parsed.alias(field.name)

    return df.select(from_csv(record, schema.toDDL(), options).alias("row")).select(
        *map(extract_field, schema)
    )


def _blanks_to_null(field: StructField) -> Column:
    sql_template = {TEXT: "nullif(`{}`, '')", DOUBLE: "nanvl(`{}`, NULL)"}.get(
        field.dataType, "`{}`"
    )
    return expr(f"{sql_template.format(field.name)} AS `{field.name}`")
