"""Column expressions for parsing CSV records and file names.

Spark's CSV reader silently truncates long records and cannot distinguish a short record from a misquoted
one, so records are split here instead, without leaving the JVM. All quantifiers are possessive, so matching
runs in linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.forms import regexp_full_match

# Strings treated as null. These match the default NA values in pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_QUOTED_FIELD = _UNCLOSED_QUOTED_FIELD + '"'
_FIELD = rf'(?:{_QUOTED_FIELD}|(?!")[^,\r\n]*+)'

# A record whose quoted fields close at a comma or the end of the record, with line breaks only inside quotes.
WELL_QUOTED_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
# A prefix of a well-quoted record that ends inside a quoted field.
UNTERMINATED_RECORD = rf"(?:{_FIELD},)*+{_UNCLOSED_QUOTED_FIELD}"


def is_blank(record: Column) -> Column:
    return F.trim(record) == ""


def is_well_quoted(record: Column) -> Column:
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    return is_plain | regexp_full_match(record, WELL_QUOTED_RECORD)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"({_QUOTED_FIELD}|[^,]*+),")
    )

    def unquote(field):
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def field_values(record: Column) -> Column:
    """Split a record into fields, replacing missing-value tokens with null."""
    return F.transform(
        split_fields(record), lambda field: F.when(~field.isin(*MISSING_TOKENS), field)
    )


def number_repeats(names: Column) -> Column:
    """Rename the k-th duplicate of a name to ``name.k``."""

    def add_suffix(name, index):
        prior_count = index - F.size(F.array_remove(F.slice(names, 1, index), name))
        return F.concat_ws(".", name, F.nullif(prior_count, F.lit(0)))

    return F.transform(names, add_suffix)


def header_names(header: Column) -> Column:
    """Parse column names from a header, using ``Unnamed: i`` for an empty name at index i."""
    return F.transform(
        split_fields(header),
        lambda name, index: F.when(
            name == "", F.concat_ws(" ", F.lit("Unnamed:"), index)
        ).otherwise(name),
    )


def file_stem(path: Column) -> Column:
    """Return the file name without its directory or final extension."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")


def table_name_for(path: Column, prefix: str) -> Column:
    """Derive a table name from a file path, sanitized for use as an unquoted SQL identifier."""
    return F.concat(
        F.lit(prefix), F.regexp_replace(F.lower(file_stem(path)), "[^a-z0-9]", "_")
    )
