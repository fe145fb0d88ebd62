"""SQL expressions for splitting CSV lines into cells and parsing cells into typed values."""

# Null markers written by data loggers and spreadsheets.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def split(line: str) -> str:
    """Split a CSV line into any number of cells, preserving quotes. Lines without quotes use a much faster path."""
    quoted_split = f"""regexp_extract_all(',' || {line}, r',((?:"{QUOTED_TEXT_PATTERN})?+[^,]*+)')"""
    return f"""if(contains({line}, '"'), {quoted_split}, split({line}, ','))"""


def unquote(cell: str) -> str:
    """Strip the enclosing quotes from a cell returned by :func:`split` and unescape doubled quotes."""
    inner = f"""regexp_extract({cell}, r'^"({QUOTED_TEXT_PATTERN})')"""
    return f"""if(startswith({cell}, '"'), replace({inner}, '""', '"'), {cell})"""


def is_missing(cell: str) -> str:
    """Check whether the cell is null or equals a null marker."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"({cell} IS NULL OR {cell} IN ({markers}))"


def is_integer(cell: str) -> str:
    """Check whether the cell is an integer, with no decimal point or exponent."""
    return f"({cell} RLIKE r'{INTEGER_PATTERN}')"


def is_number(cell: str) -> str:
    """Check whether the cell is a decimal number. A plain cast also accepts ``Infinity``, ``1d`` and hexadecimal."""
    return f"({cell} RLIKE r'{DECIMAL_PATTERN}')"


def cast_cell(cell: str, data_type: str) -> str:
    """Cast the cell to ``string``, ``bigint`` or ``double``. Missing or malformed values become null."""
    validity_checks = {
        "string": f"NOT {is_missing(cell)}",
        "bigint": is_integer(cell),
        "double": is_number(cell),
    }
    return f"CASE WHEN {validity_checks[data_type]} THEN try_cast({cell} AS {data_type}) END"
