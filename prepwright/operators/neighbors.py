"""Exact k-nearest-neighbour join over k-d cells, also for rows with missing values.

Spark has no kNN join, and a cross join is quadratic.  Here candidates are dealt into cells of a k-d tree
(``cells.Cells``) and every query meets only the cells that can hold one of its neighbours:

1. **Copies.**  Candidates that share one location keep only their ``K`` smallest ids (a query never needs more
   from one point), and queries are reduced to distinct locations.  A hot location therefore costs ``K`` rows.
2. **Cells.**  The tree is cut from a bounded sample; then all candidates are dealt into its cells, and each cell
   becomes one row of a written table.  The boxes around the cells (at most ``MAX_CELLS``) go back into the tree.
3. **Home.**  Each query is compared with a cell near it.  Its ``K``-th distance there bounds how far the true
   neighbours can be.
4. **Reach.**  The query then goes to every other cell whose box lies within that distance, and the best ``K`` of
   all cells are kept.

Both times queries and cells meet by an equi-join on the cell number.  A cell wanted by many queries is given to
several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from ..report import report
from ..session import cut_lineage, ship_package
from .cells import MAX_CELLS, SAMPLE_TO_CELL, Cells

#: Queries that one task compares with a cell.
QUERIES_TO_TASK = 20_000
#: Distances that one task computes, about; at most MAX_TASKS tasks.  Starting a task costs as much as a few million.
TASK_DISTANCES = 20_000_000
#: The same while there are fewer than two tasks to a core.
LEAST_DISTANCES = 2_000_000
MAX_TASKS = 10_000
#: Queries with further cells that a task gathers before it passes them on.
ROWS_HELD = 100_000
#: Distances held at once while a cell is searched.
_MATRIX = 1 << 18


def _nearest(queries: np.ndarray, reach: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int,
             width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and distances of each query's best ``k`` points within its reach, by distance and id."""
    has, known = ~np.isnan(queries), ~np.isnan(points)
    gaps = not (has.all() and known.all())
    step = max(1, _MATRIX // max(1, len(points)))
    for start in range(0, len(queries), step):
        q = queries[start:start + step]
        total = np.zeros((len(q), len(points)))
        for j in range(queries.shape[1]):
            diff = q[:, j:j + 1] - points[None, :, j]
            total += np.nan_to_num(diff * diff, nan=0.0, posinf=np.inf) if gaps else diff * diff
        common = has[start:start + step].astype(float) @ known.T.astype(float) if gaps else float(queries.shape[1])
        with np.errstate(divide="ignore", invalid="ignore"):
            dist = np.sqrt(np.float64(width) / common * total)
        near = dist <= reach[start:start + step, None]  # without a common feature the distance is NaN
        crowded = np.flatnonzero(near.sum(axis=1) > k)
        if crowded.size:
            kth = np.partition(np.where(near[crowded], dist[crowded], np.inf), k - 1, axis=1)[:, k - 1]
            near[crowded] &= dist[crowded] <= kth[:, None]
        row, at = np.nonzero(near)
        order = np.lexsort((ids[at], dist[row, at], row))
        ends = np.searchsorted(row, np.arange(len(q) + 1))
        for a, b in zip(ends[:-1], ends[1:]):
            best = order[a:min(b, a + k)]
            yield ids[at[best]], dist[row[best], at[best]]


def _search(features: list[str], k: int, width: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Compare the queries of a cell with its points; ``reach`` becomes the k-th distance found, if there is one."""
    def search(wanted: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or cell.empty:
            return pd.DataFrame(columns=["cell", "loc", *features, "reach", "nids", "dists"])
        ids = np.frombuffer(cell["ids"].iloc[0], dtype=np.int64)
        points = np.frombuffer(cell["points"].iloc[0]).reshape(len(ids), -1)
        found = list(_nearest(wanted[features].to_numpy(float), wanted["reach"].to_numpy(float), points, ids, k, width))
        kth = [d[-1] if len(d) == k else np.inf for _, d in found]
        return wanted[["cell", "loc", *features]].assign(reach=kth, nids=[i for i, _ in found], dists=[d for _, d in found])
    return search


def _packed_cells(candidates: DataFrame, features: list[str], tree) -> DataFrame:
    """One row per cell: ids and points as bytes, row count, and per feature the known values and their range."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(cell=tree.value.locate(rows[features].to_numpy(float)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.ascontiguousarray(rows[features].to_numpy(float))
        missing = np.isnan(points)
        return pd.DataFrame({
            "cell": rows["cell"].iloc[:1], "n": len(rows), "ids": [rows["nid"].to_numpy(np.int64).tobytes()], "points": [points.tobytes()],
            "known": [(~missing).sum(axis=0)], "low": [np.where(missing, np.inf, points).min(axis=0)],
            "high": [np.where(missing, -np.inf, points).max(axis=0)]})

    values = ", ".join(f"{f} double" for f in features)
    return (candidates.mapInPandas(place, f"nid long, {values}, cell long").groupBy("cell").applyInPandas(
        pack, "cell long, n long, ids binary, points binary, known array<long>, low array<double>, high array<double>"))


def knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    features: Sequence[str],
    k: int,
    *,
    query_id: str = "id",
    cand_id: str = "id",
    exclude_self: bool = False,
    width: int | None = None,
    cell_rows: int = 512,
    exact: bool = True,
) -> DataFrame:
    """``(qid, nid, dist)``: each query's ``k`` nearest candidates, ties by the smaller candidate id.

    Over the ``m`` features that both rows have, the distance is ``sqrt(width / m * sum of squared differences)``;
    ``width`` is the number of features unless given.  Rows without any common feature are no neighbours, so a
    query has fewer than ``k`` rows only when fewer candidates can be compared with it.  With ``exclude_self`` a
    candidate with the query's own id is skipped.  ``exact=False`` searches only cells within half the distance
    found at home, which misses few neighbours and visits far fewer cells.
    """
    spark = queries.sparkSession
    ship_package(spark)
    names = [f"f{j}" for j in range(len(features))]
    width = width or len(names)
    K = k + 1 if exclude_self else k
    values = [F.nanvl(col(f).cast("double"), F.lit(None)).alias(n) for f, n in zip(features, names)]
    some = F.coalesce(*names).isNotNull()
    q = queries.select(col(query_id).alias("qid"), *values).where(some)
    c = candidates.select(col(cand_id).alias("nid"), *values).where(some)

    place = Window.partitionBy(*names).orderBy("nid")
    c = cut_lineage(c.withColumn("_place", F.row_number().over(place)).where(F.col("_place") <= K).drop("_place"))
    places = cut_lineage(q.groupBy(*names).agg(F.min("qid").alias("loc")))

    count = c.count()
    cells = min(MAX_CELLS, -(-count // cell_rows))
    share = min(1.0, SAMPLE_TO_CELL * cells / max(1, count))
    sample = c.select(*names).sample(share, seed=7).toPandas().to_numpy(float).reshape(-1, len(names))
    tree = Cells(sample, cells, width)
    packed = cut_lineage(_packed_cells(c, names, spark.sparkContext.broadcast(tree)))
    boxes = packed.select("cell", "n", "known", "low", "high").toPandas()
    if boxes.empty:
        return spark.createDataFrame([], "qid long, nid long, dist double")
    tree.measure(boxes["cell"].to_numpy(), boxes["n"].to_numpy(), *(np.stack(boxes[x]) for x in ("known", "low", "high")))
    shared = spark.sparkContext.broadcast(tree)
    asked = f"cell long, loc long, {', '.join(f'{n} double' for n in names)}, reach double"

    def go_home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(cell=shared.value.home(rows[names].to_numpy(float)), reach=np.inf)

    def gathered(rows: pd.DataFrame, wanted: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
        """One table for many cells, as a table for each costs more than finding its queries."""
        cells, at = zip(*wanted)
        return rows.iloc[np.concatenate(at)].assign(cell=np.repeat(cells, [len(a) for a in at]))

    def go_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            points, reach, home = rows[names].to_numpy(float), rows["reach"].to_numpy(float), rows["cell"].to_numpy()
            wanted, held = [], 0
            for cell, at in shared.value.within(points, reach if exact else reach / 2):
                at = at[home[at] != cell]
                wanted.append((cell, at))
                held += len(at)
                if held >= ROWS_HELD:
                    yield gathered(rows, wanted)
                    wanted, held = [], 0
            if held:
                yield gathered(rows, wanted)

    compared = 0

    def meet(wanted: DataFrame) -> DataFrame:
        """Search each wanted cell; the counts per cell are at most MAX_CELLS rows."""
        nonlocal compared
        wanted = cut_lineage(wanted)
        sizes = wanted.groupBy("cell").count().toPandas()
        work = int((sizes.set_index("cell")["count"] * boxes.set_index("cell")["n"]).sum())
        compared += work
        # Few bytes can mean much work, so the tasks are counted here and not left to the size of the shuffle.
        busy = min(2 * spark.sparkContext.defaultParallelism, work // LEAST_DISTANCES)
        spread = (min(MAX_TASKS, 1 + max(busy, work // TASK_DISTANCES)), "cell", "task")
        tasks = [(int(cell), -(-int(n) // QUERIES_TO_TASK)) for cell, n in zip(sizes["cell"], sizes["count"])]
        tasks = F.broadcast(spark.createDataFrame(tasks, "cell long, tasks int"))
        left = wanted.join(tasks, "cell").withColumn("task", F.pmod(F.xxhash64("loc"), "tasks").cast("int")).drop("tasks")
        right = packed.select("cell", "ids", "points").join(tasks, "cell").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")
        return cut_lineage(left.repartition(*spread).groupBy("cell", "task").cogroup(right.repartition(*spread).groupBy("cell", "task")).applyInPandas(
            _search(names, K, width), f"{asked}, nids array<long>, dists array<double>"))

    near = meet(places.mapInPandas(go_home, asked))
    far = meet(near.drop("nids", "dists").mapInPandas(go_on, asked))
    report("knn_join", candidates=count, cells=len(boxes), compared=compared)
    # Neighbours stay in one list per location, then per query, so that few rows are shuffled and sorted.
    hits = F.arrays_zip(F.col("dists").alias("dist"), F.col("nids").alias("nid"))
    nearest = lambda lists, n: F.slice(F.array_sort(F.flatten(F.collect_list(lists))), 1, n).alias("hits")
    found = near.unionByName(far).where(F.size("nids") > 0).groupBy(*[F.nanvl(n, F.lit(None)).alias(n) for n in names]).agg(nearest(hits, K))

    # Back from locations to query ids; a query's own row is skipped when asked.
    out = q.join(found, [q[n].eqNullSafe(found[n]) for n in names]).select("qid", "hits")
    if exclude_self:
        others = F.filter("hits", lambda hit: hit["nid"] != F.col("qid"))
        # Stored as lists, one row per query: scores of a table against itself read the pairs several times.
        out = cut_lineage(out.groupBy("qid").agg(nearest(others, k)))
    return out.select("qid", F.inline("hits")).select("qid", "nid", "dist")
