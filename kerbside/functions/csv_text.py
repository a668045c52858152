"""RFC 4180 CSV parsing for string columns. Supports LF and CRLF, but not multiline fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_csv, regexp_replace, split, substring_index
from pyspark.sql.types import StructType

from kerbside.functions.text import strip_whitespace

# Spark's defaults escape with a backslash and trim spaces when writing; RFC 4180 does neither.
RFC_4180_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r]*+)'


def extract_header_line(content: Column) -> Column:
    """Return the first line, stripped of any byte-order mark and surrounding whitespace."""
    first_line = substring_index(content, "\n", 1)
    return strip_whitespace(regexp_replace(first_line, r"\A\ufeff", ""))


def extract_data_lines(content: Column) -> Column:
    """Return the non-empty lines after the header."""
    return F.filter(
        split(content, r"\r?\n"), lambda line, index: (index > 0) & (line != "")
    )


def is_valid_record(line: Column, num_fields: int) -> Column:
    """Check whether a line is well-formed CSV with exactly ``num_fields`` fields."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z")


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse a well-formed CSV line into a struct. Empty fields become null, even if quoted."""
    return from_csv(line, schema.toDDL(), RFC_4180_OPTIONS | {"lineSep": "\n"})
