"""Split CSV lines into cells and parse them with strict type validation.

Spark's built-in casts accept whitespace, exponents and partial dates. Input files containing such
values are malformed, so each cast is guarded by an exact format check for its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dishlake.schemas import MONEY

# Possessive quantifiers prevent the regex engine from recursing on very long cells.
_QUOTED_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'

# Regex for a well-formed value of each SQL type.
_TYPE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"-?\d+(?:\.\d+)?",
    MONEY: r"-?\d{1,16}(?:\.\d{1,2})?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?",
}


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def is_well_quoted(line: Column) -> Column:
    """Check that every quote either encloses a whole cell or is escaped by doubling inside one."""
    cell_pattern = f'(?:{_QUOTED_CELL_PATTERN}|[^",]*+)'
    return ~line.contains('"') | line.rlike(rf"\A{cell_pattern}(?:,{cell_pattern})*+\z")


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of cells, stripping enclosing quotes and unescaping doubled ones."""

    def unquote(cell: Column) -> Column:
        inner = cell.substr(F.lit(2), F.length(cell) - 2)
        is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            cell
        )

    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_CELL_PATTERN}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(line, ",")
    )


def matches_type_format(cell: Column, data_type: str) -> Column:
    """Check whether the cell matches the format of ``data_type``. The value may still be out of range."""
    return cell.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")


def parse_cell(cell: Column, data_type: str) -> Column:
    """Cast the cell to the SQL type ``data_type``, returning null if it is empty or malformed."""
    if data_type in _TYPE_PATTERNS:
        return F.when(matches_type_format(cell, data_type), cell.try_cast(data_type))
    return F.when(cell != "", cell.try_cast(data_type))
