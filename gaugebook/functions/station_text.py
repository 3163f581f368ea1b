"""Column expressions for parsing the station text format.

A station file has a free-form preamble, a units line, and then one line per month::

    Any preamble, which may look like data
                  degC    degC    days      mm   hours
       1987   3    9.4*    2.2       6     ---   101.7#  Provisional
    Site Closed

The fields are year, month, maximum and minimum temperature, days of air frost, rain and,
optionally, sunshine. Anything after them is a note.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract_all, split
from pyspark.sql.types import DataType

from gaugebook.schemas import MISSING_CODE

# Format markers: the missing-value token, the two value flags and the site closure note.
MISSING_TOKEN = "---"
STAR_FLAG = "*"
HASH_FLAG = "#"
CLOSURE_NOTE = "Site Closed"

_LINE_AND_ENDING = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"

# Padding is any character from 0x00 to 0x20 (space), including tabs and other control characters.
_PADDING = r"[\x00-\x20]"
_PADDING_IN_SQL = f"string(X'{bytes(range(0x21)).hex()}')"

# Matches a line whose second token is "degC". Uses a single anchored regex because it runs on
# every line and nearly always fails within the first few characters.
_UNITS_LINE = rf"(?i)\A{_PADDING}*+[^ ,]*+(?: ++|,)[#*]*d[#*]*e[#*]*g[#*]*c[#*]*(?:[ ,]|{_PADDING}*\z)"
_CLOSURE_LINE = rf"(?i)\A{_PADDING}*+{CLOSURE_NOTE}{_PADDING}*\z"
_BLANK_OR_CLOSURE_LINE = rf"(?i)\A{_PADDING}*+(?:{CLOSURE_NOTE}{_PADDING}*)?\z"


def split_lines(text: Column) -> Column:
    """Split text on CRLF, LF or CR. A trailing line terminator does not add an empty line."""
    return regexp_extract_all(text, lit(_LINE_AND_ENDING), 1)


def is_units_line(line: Column) -> Column:
    """True if the line's second token is ``degC`` (case-insensitive)."""
    return line.rlike(_UNITS_LINE)


def is_closure_line(line: Column) -> Column:
    """True if the line is the closure note, ignoring padding and case."""
    return line.rlike(_CLOSURE_LINE)


def is_data_line(line: Column) -> Column:
    """True unless the line is blank or a closure note."""
    return ~line.rlike(_BLANK_OR_CLOSURE_LINE)


def _to_comma_separated(column: str) -> str:
    return f"regexp_replace(btrim({column}, {_PADDING_IN_SQL}), ' ++', ',')"


def flagged_tokens(column: str) -> Column:
    """Tokenize a line, preserving flags. Token positions match those of :func:`tokens`."""
    return split(expr(_to_comma_separated(column)), ",")


def tokens(column: str) -> Column:
    """Tokenize a line and strip its flags, returning null if there are no tokens.

    The delimiter is a run of spaces or a single comma, but not a tab. Empty tokens, such as those
    left by a standalone flag, are dropped at the end of the line and preserved elsewhere.
    """
    unflagged = (
        f"replace(replace({_to_comma_separated(column)}, '{STAR_FLAG}'), '{HASH_FLAG}')"
    )
    return split(expr(f"nullif(trim(TRAILING ',' FROM {unflagged}), '')"), ",")


def parse_numeric_token(token: str, data_type: DataType) -> Column:
    """Cast ``token``, a column name or SQL expression, to ``data_type``, or null if invalid.

    ``MISSING_TOKEN`` maps to the ``MISSING_CODE`` sentinel.
    """
    cast_sql = f"try_cast({token} AS {data_type.simpleString()})"
    return expr(
        f"CASE WHEN {token} = '{MISSING_TOKEN}' THEN {MISSING_CODE} ELSE {cast_sql} END"
    )
