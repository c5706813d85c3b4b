"""Column expressions for splitting CSV text into records and cells.

Spark's CSV reader applies one schema to all files by position and does not distinguish between
missing cells, empty cells and empty extra cells. Each export has its own header and needs those
distinctions, so these expressions parse the text into arrays instead.

A quote only opens a quoted cell at the start of a cell, so a stray quote, as in ``5" pipe``, cannot
corrupt other records. All quantifiers are possessive, so matching is linear and needs no stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
)

from tenderfx.functions.names import as_column

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_CELL = rf'(?:"{_QUOTED_CONTENT}"?)?+{_UNQUOTED_CONTENT}'
_RECORD = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\r?\z)({_CELL}(?:,{_CELL})*+)"
_CELL_CONTENT = rf',"?+((?<="){_QUOTED_CONTENT}|[^,]*+)[^,]*+'
_UNCLOSED_QUOTE_LINE = (
    rf'^(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
)

# Slice length that exceeds the number of records any string can hold.
_MAX_LENGTH = 2**30


def records(text: Column | str, skip: Column | int = 0) -> Column:
    """Split CSV text into records, omitting the BOM, empty lines and the first ``skip`` records."""
    return F.slice(
        regexp_extract_all(as_column(text), lit(_RECORD), 1), skip + 1, _MAX_LENGTH
    )


def extract_header_record(text: Column | str) -> Column:
    """Return the header record, or null if there is none, without scanning the remaining text."""
    return nullif(regexp_extract(as_column(text), _RECORD, 1), lit(""))


def cells(record: Column | str) -> Column:
    """Split a record into cells and strip enclosing quotes. Call ``unescape`` on a cell before use."""
    return regexp_extract_all(
        concat(lit(","), as_column(record)), lit(_CELL_CONTENT), 1
    )


def unescape(cell: Column) -> Column:
    """Replace each escaped (doubled) quote with one quote character."""
    return replace(cell, lit('""'), lit('"'))


def header_names(header: Column | str) -> Column:
    """Return the column names in a header record without normalizing them."""
    return transform(cells(header), unescape)


def ends_inside_quotes(line: Column | str, starts_in_quotes: bool) -> Column:
    """Return true if a quoted cell is still open at the end of this physical line."""
    line = as_column(line)
    return (concat(lit('"'), line) if starts_in_quotes else line).rlike(
        _UNCLOSED_QUOTE_LINE
    )
