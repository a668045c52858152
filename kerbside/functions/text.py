"""Text cleaning and content fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    initcap,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    transform,
    when,
    xxhash64,
)

_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, so that ``O'DAL-VALE`` becomes ``O'Dal-Vale``.

    ``initcap`` alone only treats spaces as word boundaries.
    """
    runs = regexp_extract_all(text, lit(f"[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+"), 0)
    return array_join(transform(runs, lambda run: initcap(run)), "")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def empty_as_null(value: Column) -> Column:
    """Replace empty string or binary values with null."""
    return when(octet_length(value) > 0, value)


def fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent hash.

    Sums two independent 64-bit hashes of each row. The sums are partially aggregated before the
    shuffle, so no task has to hold the whole group in memory.
    """
    hashes = (xxhash64(lit(salt), *columns).cast("decimal(28,0)") for salt in (1, 2))
    return sha2(concat_ws(":", *(F.sum(row_hash) for row_hash in hashes)), 256)
