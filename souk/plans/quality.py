"""Runnable integrity checks, the combined data-quality summary and the validated rebuild.

They cover the twelve core tables, and with ``optional=True`` also the pictures,
payments and addresses that the folder holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import loading as L
from ..operators import quality as Q
from ..session import work_dir
from ..sources.schemas import FOREIGN_KEYS, LOAD_ORDER, OPTIONAL_TABLES, TABLES, TEXT_BYTES
from ..sources.sinks import committed_attempt, input_fingerprint, read_output, write_and_read, write_once
from ..sources.tables import load_tables, table_path


def check_not_null(spark: SparkSession, root: str, optional: bool = False) -> DataFrame:
    return Q.check_not_null(load_tables(spark, root, optional=optional))


def check_primary_keys(spark: SparkSession, root: str, optional: bool = False) -> DataFrame:
    return Q.check_primary_keys(load_tables(spark, root, optional=optional))


def check_unique(spark: SparkSession, root: str, optional: bool = False) -> DataFrame:
    return Q.check_unique(load_tables(spark, root, optional=optional))


def check_enums(spark: SparkSession, root: str, optional: bool = False) -> DataFrame:
    return Q.check_enums(load_tables(spark, root, optional=optional))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_ranges(load_tables(spark, root))


def check_types(spark: SparkSession, root: str, optional: bool = False) -> DataFrame:
    return Q.check_types(load_tables(spark, root, optional=optional))


def check_foreign_keys(spark: SparkSession, root: str, optional: bool = False) -> DataFrame:
    return Q.check_foreign_keys(load_tables(spark, root, optional=optional))


def _folder(spark: SparkSession, job: str, root: str, optional: bool) -> str:
    digest = input_fingerprint(spark, [table_path(root, n) for n in LOAD_ORDER + (OPTIONAL_TABLES if optional else ())])
    return f"{work_dir(spark)}/{job}/run={digest}"


def validate_dataset(spark: SparkSession, root: str, optional: bool = False) -> DataFrame:
    """Every check over every table: the detailed violations are written beside the summary."""
    out = _folder(spark, "validate_dataset", root, optional)
    details = write_and_read(Q.all_violations(load_tables(spark, root, optional=optional)), f"{out}/violations")
    write_once(Q.summarise(details), f"{out}/summary")
    return read_output(spark, f"{out}/summary")


def run_load_dataset(spark: SparkSession, root: str, out: str | None = None, optional: bool = False) -> str:
    """Rebuild the dataset at ``root`` into ``out``: ``clean/<table>``, ``quarantine/<table>``, ``summary``."""
    out = out or _folder(spark, "load_dataset", root, optional)
    if committed_attempt(spark, f"{out}/summary") is not None:
        return out
    raw = load_tables(spark, root, optional=optional)
    result = L.load(raw, lambda df, name: write_and_read(df, f"{out}/{name}"))
    write_once(result.summary, f"{out}/summary")
    return out


def load_dataset(spark: SparkSession, root: str, optional: bool = False) -> DataFrame:
    out = run_load_dataset(spark, root, optional=optional)
    return read_output(spark, f"{out}/summary")


# Plain-SQL statements of the checks, generated from the same table specifications,
# for datasets without the optional tables.
def _blind(c: str) -> str:
    return f"lower(strip_accents(rtrim({c})))"


def _violation(table: str, column: str, rule: str, where: str, rel: str | None = None) -> str:
    key = TABLES[table].key
    return (f"SELECT DISTINCT '{table}' AS table_name, CAST({key} AS BIGINT) AS row_key, "
            f"'{column}' AS column_name, '{rule}' AS rule FROM {rel or table} WHERE {where}")


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    _violation(n, c, "not_null", f"{c} IS NULL") for n in Q.NOT_NULL_TABLES for c in TABLES[n].required
)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}', CAST({TABLES[n].key} AS BIGINT), '{TABLES[n].key}', 'duplicate_key' FROM {n} "
    f"WHERE {TABLES[n].key} IS NOT NULL GROUP BY {TABLES[n].key} HAVING COUNT(*) > 1\nUNION ALL\n"
    f"SELECT '{n}', NULL, '{TABLES[n].key}', 'null_key' FROM {n} WHERE {TABLES[n].key} IS NULL "
    f"GROUP BY ALL HAVING COUNT(*) > 0"
    for n in Q.KEY_TABLES
)


def _unique_sql(n: str, c: str, rel: str | None = None) -> str:
    key = TABLES[n].key
    text = dict(TABLES[n].columns)[c].simpleString() == "string"
    v = _blind(c) if text else c
    src = rel or n
    return (
        f"SELECT DISTINCT '{n}', CAST(r.{key} AS BIGINT), '{c}', 'unique' FROM "
        f"(SELECT {key}, {v} AS v FROM {src} WHERE {c} IS NOT NULL) r JOIN "
        f"(SELECT {v} AS v, MIN({key}) AS mn FROM {src} WHERE {c} IS NOT NULL GROUP BY 1 "
        f"HAVING COUNT(DISTINCT {key}) > 1) g ON g.v = r.v WHERE r.{key} > g.mn"
    )


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(_unique_sql(n, c) for n in Q.UNIQUE_TABLES for c in TABLES[n].unique)

CHECK_ENUMS_SQL = "\nUNION ALL\n".join(
    _violation(n, c, "enum", f"{c} IS NOT NULL AND {_blind(c)} NOT IN ({', '.join(repr(v) for v in dom)})")
    for n in Q.ENUM_TABLES for c, dom in TABLES[n].enums.items()
)

CHECK_RANGES_SQL = _violation("reviews", "rating", "range", "rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5")

CHECK_TYPES_SQL = "\nUNION ALL\n".join(
    [_violation(n, c, "length", f"length({c}) > {lim}") for n in Q.LENGTH_TABLES
     for c, lim in TABLES[n].max_chars.items()]
    + [_violation(n, c, "length", f"octet_length(encode({c})) > {TEXT_BYTES}") for n in Q.LENGTH_TABLES
       for c in TABLES[n].max_bytes]
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    _violation(child, col, "foreign_key",
               f"{col} IS NOT NULL AND {col} NOT IN (SELECT {TABLES[parent].key} FROM {parent})")
    for child, col, parent in FOREIGN_KEYS if child in LOAD_ORDER
)

VALIDATE_DATASET_SQL = (
    "SELECT table_name, column_name, rule, COUNT(*) AS violations FROM (\n"
    + "\nUNION ALL\n".join([CHECK_NOT_NULL_SQL, CHECK_PRIMARY_KEYS_SQL, CHECK_UNIQUE_SQL, CHECK_ENUMS_SQL,
                            CHECK_RANGES_SQL, CHECK_TYPES_SQL, CHECK_FOREIGN_KEYS_SQL])
    + "\n) GROUP BY ALL"
)


def _row_rules_sql(rel) -> str:
    """Row-level checks (not-null, unique, domains, ranges, lengths) over relations ``rel(table)``."""
    parts = [_violation(n, c, "not_null", f"{c} IS NULL", rel(n)) for n in Q.NOT_NULL_TABLES for c in TABLES[n].required]
    parts += [_unique_sql(n, c, rel(n)) for n in Q.UNIQUE_TABLES for c in TABLES[n].unique]
    parts += [_violation(n, c, "enum", f"{c} IS NOT NULL AND {_blind(c)} NOT IN ({', '.join(repr(v) for v in dom)})",
                         rel(n)) for n in Q.ENUM_TABLES for c, dom in TABLES[n].enums.items()]
    parts += [_violation("reviews", "rating", "range", "rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5",
                         rel("reviews"))]
    parts += [_violation(n, c, "length", f"length({c}) > {lim}", rel(n)) for n in Q.LENGTH_TABLES
              for c, lim in TABLES[n].max_chars.items()]
    parts += [_violation(n, c, "length", f"octet_length(encode({c})) > {TEXT_BYTES}", rel(n))
              for n in Q.LENGTH_TABLES for c in TABLES[n].max_bytes]
    parts += [f"SELECT '{n}', CAST({TABLES[n].key} AS BIGINT), '{TABLES[n].key}', 'duplicate_key' FROM {rel(n)} "
              f"WHERE {TABLES[n].key} IS NOT NULL GROUP BY {TABLES[n].key} HAVING COUNT(*) > 1" for n in LOAD_ORDER]
    return "\nUNION ALL\n".join(parts)


def _load_dataset_sql() -> str:
    distinct = [f"d_{n} AS (SELECT DISTINCT * FROM {n})" for n in LOAD_ORDER]
    rules = [f"bad AS (SELECT DISTINCT table_name, row_key FROM ({_row_rules_sql(lambda n: 'd_' + n)}) "
             f"WHERE row_key IS NOT NULL)"]
    pre = [f"p_{n} AS (SELECT * FROM d_{n} WHERE {TABLES[n].key} IS NOT NULL AND {TABLES[n].key} NOT IN "
           f"(SELECT row_key FROM bad WHERE table_name = '{n}'))" for n in LOAD_ORDER]
    # Categories: a category stays unless its walk up through candidate
    # categories meets a parent that is set but not a candidate.
    cats = [
        "reach(start, node) AS (SELECT category_id, category_id FROM p_categories UNION "
        "SELECT r.start, c.parent_id FROM reach r JOIN p_categories c ON c.category_id = r.node "
        "WHERE c.parent_id IN (SELECT category_id FROM p_categories))",
        "k_categories AS (SELECT * FROM p_categories WHERE category_id NOT IN ("
        "SELECT r.start FROM reach r JOIN p_categories c ON c.category_id = r.node "
        "WHERE c.parent_id IS NOT NULL AND c.parent_id NOT IN (SELECT category_id FROM p_categories)))",
    ]
    kept = []
    for n in LOAD_ORDER:
        if n == "categories":
            continue
        conds = [f"({col} IS NULL OR {col} IN (SELECT {TABLES[parent].key} FROM k_{parent}))"
                 for child, col, parent in FOREIGN_KEYS if child == n]
        kept.append(f"k_{n} AS (SELECT * FROM p_{n}{' WHERE ' + ' AND '.join(conds) if conds else ''})")
    summary = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, CAST((SELECT COUNT(*) FROM {n}) AS BIGINT) AS rows_read, "
        f"CAST((SELECT COUNT(*) FROM {n}) - (SELECT COUNT(*) FROM d_{n}) AS BIGINT) AS copies_dropped, "
        f"CAST((SELECT COUNT(*) FROM d_{n}) - (SELECT COUNT(*) FROM k_{n}) AS BIGINT) AS rows_rejected, "
        f"CAST((SELECT COUNT(*) FROM k_{n}) AS BIGINT) AS rows_kept"
        for n in LOAD_ORDER
    )
    return "WITH RECURSIVE " + ",\n".join(distinct + rules + pre + cats + kept) + "\n" + summary


LOAD_DATASET_SQL = _load_dataset_sql()
