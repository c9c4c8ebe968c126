"""DuckDB SQL versions of the cleansing rules, shared by the other ``sql`` modules.

Those modules define each query's expected result as plain SQL over a directory of extracts.
They share no code with the Spark jobs, so the tests compare two independent implementations.
"""

from __future__ import annotations


def trimmed(text: str) -> str:
    """Trim only U+0020, since DuckDB's one-argument ``trim`` also strips non-breaking spaces."""
    return f"trim({text}, ' ')"


def folded(text: str) -> str:
    """Trim and lowercase text."""
    return f"lower({trimmed(text)})"


def integer(text: str, kind: str = "INTEGER") -> str:
    """Parse an integer of the given SQL type. Blank text returns 0."""
    return f"""(CASE WHEN {trimmed(text)} = '' THEN 0
        WHEN regexp_full_match({trimmed(text)}, '[+-]?[0-9]+')
        THEN TRY_CAST({trimmed(text)} AS {kind}) END)"""


def identifier(text: str) -> str:
    """Parse a 64-bit integer."""
    return integer(text, "BIGINT")


def hour(text: str) -> str:
    """Parse an integer from 0 to 255."""
    return f"(CASE WHEN {integer(text)} BETWEEN 0 AND 255 THEN {integer(text)} END)::SMALLINT"


def flag(text: str) -> str:
    """Parse a boolean from ``true``, ``false`` or an integer."""
    return f"""(CASE {folded(text)} WHEN 'true' THEN true WHEN 'false' THEN false
        ELSE {integer(text)} <> 0 END)"""


def decimal(text: str, size: str = "18,2") -> str:
    """Parse a decimal with a point or comma, rounded to the precision and scale in ``size``."""
    normalized = f"replace({trimmed(text)}, ',', '.')"
    return f"""(CASE WHEN regexp_full_match({normalized}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        THEN TRY_CAST({normalized} AS DECIMAL({size})) END)"""


def moment(text: str) -> str:
    """Parse ``M/D/YYYY`` with an optional time as a timestamp. Years before 1753 return null."""
    pattern = r"\d\d?/\d\d?/\d{4}( \d\d?:[0-5]\d(:[0-5]\d)?)?"
    parsed = f"try_strptime({trimmed(text)}, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y'])"
    return f"""(CASE WHEN regexp_full_match({trimmed(text)}, '{pattern}') AND year({parsed}) >= 1753
        THEN {parsed} END)"""


def date_key(date_expr: str) -> str:
    """Convert a date or timestamp to its ``yyyyMMdd`` integer key."""
    return f"strftime({date_expr}, '%Y%m%d')::INTEGER"


def total(amount: str) -> str:
    """Sum a monetary amount as ``DECIMAL(28,2)``."""
    return f"sum({amount})::DECIMAL(28,2)"


def count_if(condition: str) -> str:
    """Count the rows that match a condition."""
    return f"count(*) FILTER ({condition})"


IS_CART = f"coalesce(ends_with({trimmed('url')}, '/cart'), false)"

CALENDAR = f"""(
    SELECT {date_key("day")} AS date_key, day::DATE AS full_date, year(day)::SMALLINT AS year,
           quarter(day)::SMALLINT AS quarter, month(day)::SMALLINT AS month,
           monthname(day) AS month_name, weekofyear(day)::SMALLINT AS week_of_year,
           dayofmonth(day)::SMALLINT AS day_of_month, (dayofweek(day) + 1)::SMALLINT AS day_of_week,
           dayname(day) AS day_name, isodow(day) > 5 AS is_weekend
    FROM generate_series(DATE '2015-01-01', DATE '2018-12-31', INTERVAL 1 DAY) AS days(day)
)"""

# Sales lines whose order date exists in the date dimension.
DATED_SALES = f"""(
    SELECT s.*, c.full_date AS order_date, c.year::INTEGER AS order_year,
           s.order_date_key // 100 AS month_key
    FROM stored_sales s JOIN {CALENDAR} c ON c.date_key = s.order_date_key
)"""
