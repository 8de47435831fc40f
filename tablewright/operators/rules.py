"""Columns that identify a row or determine another column, but for a few faulty rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from math import prod
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = "determinants string, determined string, exceptions bigint"
#: Rows that a task looks at. A value is frequent if it is in more rows than that.
TASK_ROWS = 250_000
#: Values in a part of the table, if it has to be dealt out.
TASK_VALUES = 1_000_000
#: Stands for the row itself, as what a set of columns determines.
ROW = -1
COUNTS = "rule int, x1 bigint, x2 bigint, a bigint, n bigint, most bigint"
FIRST_COUNTS = "what int, value bigint, n bigint"
Rule = tuple[tuple[int, int], int]


def _digests(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """63 bits for each value, NULL being a value of its own, in columns ``0, 1, ...``."""
    def digest(name: str) -> Column:
        c = F.col(f"`{name}`")
        return F.shiftrightunsigned(F.xxhash64(c, c.isNull()), 1)

    return df.select(*[digest(c).alias(str(i)) for i, c in enumerate(names)])


def _dealt_out(digests: DataFrame) -> DataFrame:
    """The table in parts of bounded size: each row is sent to several places, which a task holds in memory."""
    rows, largest = digests.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    columns = len(digests.columns)
    return digests.repartition(rows * columns // TASK_VALUES + 1) if rows and largest * columns > 2 * TASK_VALUES else digests


def _by_columns(rules: Sequence[Rule]) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """The number and the determined column of each rule, by its determining columns."""
    found = defaultdict(list)
    for i, (x, a) in enumerate(rules):
        found[x].append((i, a))
    return found


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of about ``TASK_ROWS`` rows at a time."""
    def columns() -> list[np.ndarray]:
        found = [c.to_numpy() for c in pa.Table.from_batches(held).columns]
        held.clear()
        return found

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= TASK_ROWS:
            yield columns()
    if sum(map(len, held)):
        yield columns()


def _most_frequent(group: np.ndarray, codes: np.ndarray, different: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The groups that occur, their rows and the rows of the most frequent code in each."""
    cells, n = np.unique(group * different + codes, return_counts=True)
    of = cells // different
    first = np.flatnonzero(np.diff(of, prepend=-1))
    return of[first], np.add.reduceat(n, first), np.maximum.reduceat(n, first)


def _first_counts(batches: Iterator[pa.RecordBatch], rules: Mapping[tuple[int, int], Sequence[tuple[int, int]]], tolerance: float) -> Iterator[pa.RecordBatch]:
    """How often each column has each value, and the faults of each rule within a portion of the rows.

    ``what`` is the number of a column, or that of a rule after those of the columns.
    Most rules fail at a glance: a rule is looked at in a few rows first, and no
    further once its faults are more than the portion tolerates.
    """
    for table in _portions(batches):
        rows, codes, different, faults = len(table[0]), [], [], {}
        for i in range(len(table)):
            values, code, n = np.unique(table[i], return_inverse=True, return_counts=True)
            table[i] = None  # its codes do from here on, in half the memory
            codes.append(code.astype(np.int32))
            different.append(len(values))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), i, np.int32)), pa.array(values), pa.array(n)], ["what", "value", "n"])
        for (c, d), determined in rules.items():
            for part in (rows // 16, rows // 4, rows):
                determined = [(rule, a) for rule, a in determined if faults.get(rule, 0) <= tolerance * rows]
                if not (part and determined):
                    continue
                _, group, sizes = np.unique(codes[c][:part] * np.int64(different[d]) + codes[d][:part], return_inverse=True, return_counts=True)
                repeated = np.flatnonzero(sizes[group] > 1)  # a row on its own is no fault
                group = group[repeated]
                for rule, a in determined:
                    if a == ROW:
                        faults[rule] = part - len(sizes)
                    elif len(repeated):
                        faults[rule] = len(repeated) - _most_frequent(group, codes[a][repeated], different[a])[2].sum()
        found = [(len(table) + rule, n) for rule, n in faults.items() if n]
        what, n = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(what, pa.int32()), pa.nulls(len(n), pa.int64()), pa.array(n, pa.int64())], ["what", "value", "n"])


def _count(batches: Iterator[pa.RecordBatch], rules: Mapping[tuple[int, int], Sequence[tuple[int, int]]]) -> Iterator[pa.RecordBatch]:
    """Rows and most frequent values of the groups that a task's share of the rows holds."""
    batches = list(batches)
    if not batches:
        return
    place, *table = (c.to_numpy() for c in pa.Table.from_batches(batches).columns)
    found = []

    def add(rule: int, x1: object, x2: object, a: object, n: object, most: object) -> None:
        size = np.size(n)
        found.append([np.full(size, rule), *(pa.nulls(size, pa.int64()) if v is None else np.broadcast_to(v, size) for v in (x1, x2, a, n, most))])

    for p in np.unique(place):
        values = [c[place == p] for c in table]
        different, codes = zip(*(np.unique(v, return_inverse=True) for v in values))
        for (c, d), determined in rules.items():
            here = p in (c, d)
            determined = [(rule, a) for rule, a in determined if here or p in (a, ROW)]
            chosen = np.flatnonzero((values[c] < 0) & ((values[d] < 0) | (p == d)) if p != c else np.ones(len(values[c]), bool))
            if not (determined and len(chosen)):
                continue
            both, group, sizes = np.unique(codes[c][chosen] * len(different[d]) + codes[d][chosen], return_inverse=True, return_counts=True)
            x1, x2 = different[c][both // len(different[d])], different[d][both % len(different[d])]
            if here:  # these groups are whole, and a row on its own is no fault
                repeated = sizes[group] > 1
                chosen, group = chosen[repeated], group[repeated]
            for rule, a in determined:
                if a == ROW:
                    add(rule, *((None, None, None, sizes.sum() - len(sizes), 0) if here else (x1, x2, None, sizes, 1)))
                    continue
                if p == ROW:
                    kept = values[a][chosen] < 0
                    cells, n = np.unique(group[kept] * len(different[a]) + codes[a][chosen[kept]], return_counts=True)
                    of = cells // len(different[a])
                    add(rule, x1[of], x2[of], different[a][cells % len(different[a])], n, None)
                elif len(chosen):
                    of, n, most = _most_frequent(group, codes[a][chosen], len(different[a]))
                    add(rule, *((None, None, None, n.sum() - most.sum(), 0) if here else (x1[of], x2[of], None, n, most)))
    types = [pa.int32(), *[pa.int64()] * 5]
    for some in found and [zip(*found)]:
        columns = [pa.chunked_array([pa.array(v, t) for v in c]).combine_chunks() for c, t in zip(some, types)]
        yield pa.RecordBatch.from_arrays(columns, ["rule", "x1", "x2", "a", "n", "most"])


def _faults(digests: DataFrame, rows: int, frequent: Sequence[Sequence[int]], rules: Sequence[Rule]) -> dict[Rule, int]:
    """The fewest rows to remove so that rows equal in a rule's columns are equal in the column it determines.

    Rows equal in a column go to one task, which counts all rules with this column,
    so that the table moves once per column, not per rule. Frequent values would
    overload a task: a group of rows is counted by its first column whose value is
    not frequent, or by the determined column if there is none. Rows whose values
    are all frequent are few different ones, and counted anywhere. A row goes only
    where a rule needs it, with the columns of the rules that are counted there.
    """
    names = digests.columns
    #: For each place, the columns it needs, and which columns' values must be frequent for a row to be counted there.
    needed, after = defaultdict(set), defaultdict(set)
    for x, a in rules:
        passed = []
        for place in [*dict.fromkeys((*x, a)), ROW]:
            needed[place].update({*x, a} - {ROW})
            after[place].add(frozenset(passed))
            if place == ROW or not frequent[place]:
                break
            passed.append(place)
    needed[ROW] = set(range(len(names)))  # they spread the rows over the tasks

    def goes_to(place: int) -> Column:
        least = [s for s in after[place] if not any(other < s for other in after[place])]
        here = F.lit(True) if place == ROW else F.col(names[place]) >= 0
        return here & reduce(or_, [reduce(and_, [F.col(names[c]) < 0 for c in s], F.lit(True)) for s in least])

    marked = digests.select(*[F.when(F.col(c).isin(v), F.bitwise_not(c)).otherwise(F.col(c)).alias(c) if v else F.col(c) for c, v in zip(names, frequent)])
    places = F.array_compact(F.array(*[F.when(goes_to(p), F.lit(p)) for p in after]))
    spread = marked.select(F.explode(places).alias("place"), "*").select(
        "place", *[F.when(F.col("place").isin([p for p in needed if i in needed[p]]), F.col(c)).otherwise(0).alias(c) for i, c in enumerate(names)]
    )
    together = F.coalesce(F.get(F.array(*names), F.nullif("place", F.lit(ROW))), F.xxhash64(*names))
    by_set = _by_columns(rules)
    counts = spread.repartition(rows * len(after) // TASK_ROWS + 1, "place", together).mapInArrow(lambda batches: _count(batches, by_set), COUNTS)
    cells = counts.groupBy("rule", "x1", "x2", "a").agg(F.sum("n").alias("n"), F.max("most").alias("most"))
    groups = cells.groupBy("rule", "x1", "x2").agg((F.sum("n") - F.max(F.coalesce("most", "n"))).alias("faults"))
    faults = groups.groupBy("rule").agg(F.sum("faults").alias("faults")).collect()  # one row per rule
    return dict.fromkeys(rules, 0) | {rules[r["rule"]]: r["faults"] for r in faults}


def column_rules(df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rules over one or two columns that hold for all but a share of ``tolerance`` of the rows.

    ``determined`` is ``*`` where the columns identify a row; ``exceptions``
    counts the rows in the way. A rule of two columns is left out where one of
    them is enough, and so is what identifying columns determine.

    The table is looked at where it lies first. Faults within a portion of the rows
    are faults of the whole table, so most rules are out before any row moves. So
    are those by which columns with few values determine one with many: each of a
    group's different values but one costs a row. What comes to the driver is a
    number per rule and the frequent values. In an empty table, every column identifies.
    """
    names = sorted(df.columns)
    digests, columns = _dealt_out(_digests(df, names)), range(len(names))
    rules = [(x, a) for x in combinations_with_replacement(columns, 2) for a in (ROW, *columns) if a not in x and (x[0] < x[1] or a != ROW)]
    by_set = _by_columns(rules)
    first = digests.mapInArrow(lambda batches: _first_counts(batches, by_set, tolerance), FIRST_COUNTS)
    often = F.collect_list(F.when(F.col("n") > TASK_ROWS, F.col("value"))).alias("frequent")
    counts = first.groupBy("what", "value").agg(F.sum("n").alias("n")).groupBy("what").agg(F.count("value").alias("different"), F.sum("n").alias("n"), often)
    found = {r["what"]: r for r in counts.collect()}
    rows = found[0]["n"] if found else 0
    different = [found[i]["different"] if rows else 0 for i in columns]
    least = {rule: found[len(names) + i]["n"] for i, rule in enumerate(rules) if len(names) + i in found}

    def holds(exceptions: int) -> bool:
        return exceptions <= tolerance * rows

    identifying = {((i,), ROW): rows - n for i, n in enumerate(different) if holds(rows - n)}
    rules = [
        (tuple(sorted(x, key=lambda i: -different[i])), a) for x, a in rules
        if not any(((c,), ROW) in identifying for c in x) and holds(least.get((x, a), 0))
        and holds((rows if a == ROW else different[a]) - prod(different[c] for c in set(x)))
        and (a == ROW or different[a] < rows)  # it would identify rows, too
    ]
    faults = _faults(digests, rows, [found[i]["frequent"] for i in columns], rules) if rules else {}
    held = {(tuple(sorted(set(x))), a): n for (x, a), n in faults.items() if holds(n)}
    smallest = {
        (x, a): n for (x, a), n in held.items()
        if len(x) == 1 or not (any(((c,), a) in held for c in x) or (a != ROW and (x, ROW) in held))
    }
    return df.sparkSession.createDataFrame(
        [(",".join(names[c] for c in x), "*" if a == ROW else names[a], n) for (x, a), n in (identifying | smallest).items()], SCHEMA
    )
