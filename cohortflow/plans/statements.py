"""DuckDB reference SQL for the queries, written independently of the Spark plans.

``sql/<query>.sql`` defines a query's expected result, favouring clarity over scalability. The
tests compare each query with its reference SQL. Input tables must be registered under their
own names.
"""

import re
from importlib.resources import files

SQL_DIR = files(__package__) / "sql"
SHARED_RELATIONS_FILE = "_records_and_stays.sql"

# Macros that the reference SQL can apply to a column.
SQL_MACROS = {
    "as_date": (
        "(CASE WHEN contains({0}, '0000') THEN NULL"
        " WHEN regexp_full_match({0}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')"
        " THEN try_strptime({0}, '%m/%d/%Y')"
        " WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]')"
        " THEN try_strptime({0}, '%Y-%m-%d') END)::DATE"
    ),
    "month_no": "(month({0}) + 12 * (year({0}) - 2000))::INT",
    "term_days": (
        "(CASE WHEN regexp_full_match({0}, '[0-9]{{1,3}}Y [0-9]{{1,3}}M [0-9]{{1,3}}D')"
        " THEN 360 * try_cast(regexp_extract({0}, '([0-9]+)Y', 1) AS INT)"
        " + 30 * try_cast(regexp_extract({0}, '([0-9]+)M', 1) AS INT)"
        " + try_cast(regexp_extract({0}, '([0-9]+)D', 1) AS INT) END)"
    ),
}


def render_sql(body: str, records: str = "custody_records") -> str:
    """Render self-contained SQL by prepending the shared CTEs and expanding macros.

    ``result_of(<query>)`` is replaced with that query's SQL as a subquery. ``records`` is the
    table or subquery from which the shared CTEs read raw records.
    """
    shared_ctes = (
        (SQL_DIR / SHARED_RELATIONS_FILE)
        .read_text("utf-8")
        .replace("custody_records", records)
    )
    sql = f"{shared_ctes}SELECT * FROM (\n{body}\n)"
    while query_ref := re.search(r"result_of\((\w+)\)", sql):
        sql = sql.replace(query_ref[0], f"(\n{_read_sql_file(query_ref[1])})")
    macro_pattern = rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)"
    return re.sub(
        macro_pattern, lambda match: SQL_MACROS[match[1]].format(match[2]), sql
    )


def _read_sql_file(query_name: str) -> str:
    return (SQL_DIR / f"{query_name}.sql").read_text("utf-8")


def get_query_sql(query_name: str) -> str:
    """Return the rendered reference SQL for a query."""
    return render_sql(_read_sql_file(query_name))


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (
        entry.name for entry in SQL_DIR.iterdir() if entry.name != SHARED_RELATIONS_FILE
    )
    return sorted(name.removesuffix(".sql") for name in file_names)
