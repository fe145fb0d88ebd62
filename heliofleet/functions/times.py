"""SQL expressions for wall-clock time arithmetic.

Readings have no time zone. Unlike ``date_trunc`` and ``timestampdiff``, these expressions never convert to a zoned
timestamp, so results are independent of the session time zone and times in daylight saving gaps are preserved.
"""

# Data loggers write two timestamp formats: 2024-03-09 06:15:00 and 09-03-2024 06:15. Zero padding is optional.
YEAR_FIRST_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"
DAY_FIRST_PATTERN = r"\d\d?-\d\d?-(?!0000)\d{4} \d\d?:\d\d?"

DAY = "CAST(reading_time AS DATE)"


def parse_time(text: str) -> str:
    """Parse ``text`` as a timestamp in either logger format. Other formats and invalid dates become null."""
    # Reordering fields by position and casting is several times faster than regex replacement or format-based parsing.
    dash_pos = f"instr({text}, '-')"
    space_pos = f"instr({text}, ' ')"
    year = f"substr({text}, {space_pos} - 4, 4)"
    time_part = f"substr({text}, {space_pos})"
    day = f"left({text}, {dash_pos} - 1)"
    dashed_month = f"substr({text}, {dash_pos}, {space_pos} - 4 - {dash_pos})"
    return rf"""try_cast(
        CASE WHEN {text} RLIKE r'^(?:{YEAR_FIRST_PATTERN}|{DAY_FIRST_PATTERN})\z'
             THEN if({dash_pos} = 5, {text}, concat({year}, {dashed_month}, {day}, {time_part})) END
        AS TIMESTAMP_NTZ)"""


def seconds_between(start: str, end: str) -> str:
    """Compute the number of whole wall-clock seconds from ``start`` to ``end``."""
    return f"CAST({end} - {start} AS BIGINT)"


def add_seconds(timestamp: str, seconds: int) -> str:
    """Add a fixed number of seconds to ``timestamp``."""
    return f"({timestamp} + INTERVAL {seconds} SECONDS)"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate ``timestamp`` to the hour."""
    return f"(CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"
