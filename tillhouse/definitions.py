"""Reference SQL definitions of the queries, written for DuckDB.

Each definition is stored in the ``sql`` directory of its query's package. It specifies the expected
result, favouring clarity over scalability, and the tests validate the Spark code against it.
``${name}`` inlines another definition as a subquery.
"""

import re
from functools import cache
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

# Parsing macros that definitions call like functions. Malformed input yields null.
_SQL_MACROS = {
    "as_id": "CASE WHEN regexp_full_match(@, '[0-9]{1,18}') THEN try_cast(@ AS BIGINT) END",
    "as_integer": "CASE WHEN regexp_full_match(@, '-?[0-9]+') THEN try_cast(@ AS BIGINT) END",
    "as_amount": (
        "CASE WHEN regexp_full_match(@, '-?[0-9]{1,16}([.][0-9]{1,2})?')"
        " THEN try_cast(@ AS DECIMAL(18, 2)) END"
    ),
    "as_time": (
        "CASE WHEN strftime(try_cast(@ AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = @"
        " AND length(@) = 19 AND @ >= '1970' AND @ < '2100' THEN try_cast(@ AS TIMESTAMP) END"
    ),
    "as_birthday": (
        "CASE WHEN strftime(try_cast(@ AS DATE), '%Y-%m-%d') = @"
        " AND length(@) = 10 AND @ >= '1900' AND @ < '2100' THEN try_cast(@ AS DATE) END"
    ),
    "as_epoch_ms": "CASE WHEN @ BETWEEN 0 AND 4102444799999 THEN @ END",
    "as_text": (
        "CASE WHEN json_type(@) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"
        " THEN json_extract_string(@, '$') END"
    ),
    "as_words": (
        f"regexp_extract_all(translate(@, '{ascii_uppercase}', '{ascii_lowercase}'),"
        r" '[^ \t\r\n\x{3000}]+')"
    ),
    "shop_time": "(make_timestamp(1000 * @) + INTERVAL 8 HOUR)",
    "shop_ms": "epoch_ms(@ - INTERVAL 8 HOUR)",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([^()]*)\)")
_SUBQUERY = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a query has a SQL definition. Approximations and ML models do not."""
    return name in _find_sql_files()


def definition(name: str) -> str:
    """Return a query's fully expanded SQL, which reads views named after the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    sql = _MACRO_CALL.sub(
        lambda match: _SQL_MACROS[match[1]].replace("@", f"({match[2]})"), sql
    )
    return _SUBQUERY.sub(lambda match: f"(\n{definition(match[1])})", sql)
