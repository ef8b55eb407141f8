"""Rebuilding the whole dataset from raw exports: typed read, validation, quarantine.

Per table, identical rows collapse to one.  A row is then rejected when its key
is NULL or shared with a different row, or when a row-level check (required
columns, uniqueness, domains, ranges, lengths) reports it.  Foreign keys are
checked against the kept parent rows only; tables are processed parents first,
so one pass settles every edge of the acyclic part of the schema, and the
self-reference of categories is repeated until no further row drops out.
Kept rows form the clean tables, rejected rows go to a quarantine with their rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import blind
from ..sources.schemas import FOREIGN_KEYS, LOAD_ORDER, TABLES
from ..sources.sinks import side_by_side
from ..sources.tables import Tables, with_optional
from . import quality as Q
from .catalog import apply_defaults


@dataclass
class LoadResult:
    kept: dict[str, DataFrame]
    quarantine: dict[str, DataFrame]
    summary: DataFrame


def row_rules(t: Tables, broken: Tables) -> DataFrame:
    """``(table_name, row_key, rule)`` for keys a row-level or key check rejects.

    ``broken`` holds the ``quality.broken_rows`` of each table, which are few.
    """
    checks = Q._union([
        Q.check_not_null(broken), Q.check_unique(t), Q.check_enums(broken), Q.check_ranges(broken), Q.check_types(broken),
    ]).select("table_name", "row_key", F.concat_ws(":", "rule", "column_name").alias("rule"))
    dups = []
    for n in with_optional(t, LOAD_ORDER):
        key = TABLES[n].key
        dups.append(
            t[n].groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col(key).isNotNull() & (F.col("_n") > 1))
            .select(F.lit(n).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                    F.lit("duplicate_key").alias("rule"))
        )
    return Q._union([checks] + dups)


def _lost_parents(rows: DataFrame, name: str, edges: list[tuple[str, str]], kept: dict[str, DataFrame]) -> DataFrame:
    """``(_col, _ref)``: distinct references of ``rows`` that no kept parent has."""
    out = []
    for col, parent in edges:
        parents = (rows if parent == name else kept[parent]).select(F.col(TABLES[parent].key).alias("_ref"))
        refs = rows.select(F.lit(col).alias("_col"), F.col(col).alias("_ref")).filter(F.col("_ref").isNotNull())
        out.append(refs.distinct().join(parents, "_ref", "left_anti").select("_col", "_ref"))
    return Q._union(out)


def _without_parents(judged: DataFrame, columns: list[str], lost: DataFrame) -> DataFrame:
    """Rows that name a lost parent get the foreign-key rule, unless they failed before.

    Lost references are few next to the rows, so Spark can send them to the rows
    instead of exchanging the rows once for each parent.
    """
    orphan = F.lit(False)
    for col in columns:
        mark = f"_lost_{col}"
        refs = lost.filter(F.col("_col") == col).select(F.col("_ref").alias(col), F.lit(True).alias(mark))
        judged = judged.join(refs, col, "left")
        orphan = orphan | F.col(mark).isNotNull()
    rules = F.coalesce("rules", F.when(orphan, F.array(F.lit("foreign_key"))))
    return judged.withColumn("rules", rules).drop(*[f"_lost_{c}" for c in columns])


def generations(tables: list[str]) -> list[list[str]]:
    """The tables in groups: each refers only to tables of earlier groups, or to itself."""
    depth: dict[str, int] = {}
    for n in tables:
        depth[n] = 1 + max((depth[p] for child, _, p in FOREIGN_KEYS if child == n and p != n), default=-1)
    return [[n for n in tables if depth[n] == d] for d in range(max(depth.values()) + 1)]


def load(raw: Tables, materialise) -> LoadResult:
    """Validate the raw tables.  ``materialise(df, name)`` writes a frame and returns it read back.

    ``raw`` must hold every table of the load order; optional tables follow if it
    has them.  A row fails by its key alone, so the failed rows, which are few,
    are stored first and the clean table is every other row.  Tables that do not
    refer to each other are judged at the same time.
    """
    spark = raw.spark
    tables = with_optional(raw, LOAD_ORDER)

    def stored(frames: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
        done = side_by_side(spark, [partial(materialise, df, f"{folder}/{n}") for n, df in frames.items()])
        return dict(zip(frames, done, strict=True))

    counted = stored({n: raw[n].groupBy(*raw[n].columns).agg(F.count(F.lit(1)).alias("_copies")) for n in tables}, "_distinct")
    deduped = {n: df.drop("_copies") for n, df in counted.items()}
    broken = stored({n: Q.broken_rows(df, n) for n, df in deduped.items() if any(Q.row_flags(n).values())}, "_broken")
    rules = row_rules(Tables(spark, None, deduped), Tables(spark, None, broken))
    per_key = materialise(rules.groupBy("table_name", "row_key").agg(F.sort_array(F.collect_set("rule")).alias("rules")), "_rules")

    kept: dict[str, DataFrame] = {}
    quarantine: dict[str, DataFrame] = {}

    def judge(n: str) -> None:
        key = TABLES[n].key
        bad = per_key.filter(F.col("table_name") == n).select(F.col("row_key").alias(key), "rules")
        judged = deduped[n].join(bad, key, "left").withColumn(
            "rules", F.when(F.col(key).isNull(), F.array(F.lit("null_key"))).otherwise(F.col("rules")))
        edges = [(c, p) for child, c, p in FOREIGN_KEYS if child == n]
        self_ref = any(p == n for _, p in edges)
        rnd = 0
        while edges:
            # Rows that failed before keep their rules, so their references matter only where they can be parents themselves.
            rows = judged.filter(F.col("rules").isNull()) if self_ref else deduped[n]
            lost = materialise(_lost_parents(rows, n, edges, kept), f"_lost/{n}/round={rnd}")
            judged = _without_parents(judged, [c for c, _ in edges], lost)
            if not self_ref or lost.isEmpty():
                break
            # A category whose parent was dropped drops out in turn; repeat until stable.
            judged = materialise(judged, f"_judged/{n}/round={rnd}")
            rnd += 1
        failed = judged.filter(F.col("rules").isNotNull()).select(*deduped[n].columns, "rules")
        quarantine[n] = materialise(failed, f"quarantine/{n}")
        kept[n] = materialise(deduped[n].filter(F.col(key).isNotNull()).join(
            quarantine[n].select(key), key, "left_anti").select(*deduped[n].columns), f"clean/{n}")

    for group in generations(tables):
        side_by_side(spark, [partial(judge, n) for n in group])

    # One line of zeros per table, so that an empty table is listed too.
    marks = [spark.createDataFrame([(n, 0, 0, 0) for n in tables], "table_name string, read bigint, distinct bigint, rejected bigint")]
    for n in tables:
        name, none, one = F.lit(n).alias("table_name"), F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
        marks.append(counted[n].select(name, F.col("_copies").alias("read"), one.alias("distinct"), none.alias("rejected")))
        marks.append(quarantine[n].select(name, none.alias("read"), none.alias("distinct"), one.alias("rejected")))
    summary = Q._union(marks).groupBy("table_name").agg(*[F.sum(c).alias(c) for c in ("read", "distinct", "rejected")]).select(
        "table_name", F.col("read").alias("rows_read"),
        (F.col("read") - F.col("distinct")).alias("copies_dropped"),
        F.col("rejected").alias("rows_rejected"),
        (F.col("distinct") - F.col("rejected")).alias("rows_kept"),
    )
    return LoadResult(kept, quarantine, summary)


def append_rows(t: Tables, name: str, rows: DataFrame, now) -> tuple[Tables, DataFrame]:
    """Add a batch that names only some columns of ``name``; returns (new tables, rejects).

    Omitted columns take their defaults.  A batch row is rejected (with its
    rules) when a row-level check reports it, its key is NULL, repeated in the
    batch or already used, a unique value repeats an existing row's or a
    lower-keyed batch row's under the blind comparison, or a reference names
    no parent.  The rest are appended; the input tables are not changed.
    """
    spec = TABLES[name]
    key = spec.key
    batch = apply_defaults(rows, name, now)
    existing = t[name]
    own = Tables(t.spark, None, {name: batch})
    checks = [Q.check_not_null(own, (name,))] if spec.required else []
    if spec.enums:
        checks.append(Q.check_enums(own, (name,)))
    if spec.max_chars or spec.max_bytes:
        checks.append(Q.check_types(own, (name,)))
    if name == "reviews":
        checks.append(Q.check_ranges(own))
    rules = [c.select("row_key", F.concat_ws(":", "rule", "column_name").alias("rule")) for c in checks]
    keyed = batch.select(F.col(key).alias("row_key"))
    counts = keyed.groupBy("row_key").agg(F.count(F.lit(1)).alias("_n"))
    rules.append(counts.filter(F.col("_n") > 1).select("row_key", F.lit("duplicate_key").alias("rule")))
    rules.append(keyed.join(existing.select(F.col(key).alias("row_key")), "row_key", "left_semi")
                 .select("row_key", F.lit("duplicate_key").alias("rule")))
    types = dict(spec.columns)
    for c in spec.unique:
        text = types[c].simpleString() == "string"
        value = blind(c) if text else F.col(c)
        mine = batch.filter(F.col(c).isNotNull()).select(F.col(key).alias("row_key"), value.alias("_v"))
        taken = existing.filter(F.col(c).isNotNull()).select(value.alias("_v")).distinct()
        first = mine.groupBy("_v").agg(F.min("row_key").alias("_first"))
        hit = mine.join(taken.withColumn("_taken", F.lit(True)), "_v", "left").join(first, "_v").filter(
            F.col("_taken").isNotNull() | (F.col("row_key") != F.col("_first")))
        rules.append(hit.select("row_key", F.lit(f"unique:{c}").alias("rule")))
    for child, col, parent in FOREIGN_KEYS:
        if child != name:
            continue
        parents = t[parent].select(F.col(TABLES[parent].key).alias("_p"))
        if parent == name:
            parents = parents.unionByName(batch.select(F.col(key).alias("_p")))
        orphans = batch.filter(F.col(col).isNotNull()).join(
            parents.distinct(), F.col(col) == F.col("_p"), "left_anti")
        rules.append(orphans.select(F.col(key).alias("row_key"), F.lit(f"foreign_key:{col}").alias("rule")))
    found = Q._union(rules).groupBy("row_key").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    null_keys = batch.filter(F.col(key).isNull()).select(F.lit(None).cast("bigint").alias("row_key"),
                                                        F.array(F.lit("null_key")).alias("rules"))
    rejects = found.unionByName(null_keys)
    accepted = batch.filter(F.col(key).isNotNull()).join(
        found.select(F.col("row_key").alias(key)), key, "left_anti")
    return t.replace(**{name: existing.unionByName(accepted.select(*existing.columns))}), rejects
