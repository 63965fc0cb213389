"""Nearest neighbours by inner product, through a tree of k-means clusters.

*Tree.* A bounded sample of the vectors is split into clusters, these again,
and so on, down to small leaves. Every vector of the table belongs to the leaf
that it reaches by going to the nearest centroid each time.

*Search.* A query keeps the open nodes of the tree in a priority queue and
always opens the one whose centroid promises the largest inner product, so it
meets the leaves best bin first. How many leaves a query visits is calibrated:
some queries are compared with all vectors, and visits are widened until the
leaves visited hold enough of their true neighbours.

*Shelves.* Leaves are gathered on shelves of bounded size, and a large leaf
takes several. A query travels once to each shelf that holds a leaf it visits.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.llm.storage import shared_object, stored
from evflow.llm.texts import U64, mixed
from evflow.operators.ranking import top_n

NEIGHBOURS = 20
SAMPLE = 32768  # vectors that the tree is made from
LEAF = 32  # sample vectors in a leaf, at most
BRANCHES = 16
TRIALS = 256  # queries compared with all vectors
RECALL = 0.97  # of the neighbours of these
SHELF = 8192  # vectors
QUERIES_EVERY = 20


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Cluster number of each point; deterministic."""
    centroids = points[np.random.default_rng(0).choice(len(points), k, replace=False)]
    for _ in range(rounds):
        home = nearest_centroid(points, centroids)
        for c in range(k):
            if (home == c).any():
                centroids[c] = points[home == c].mean(0)
    return nearest_centroid(points, centroids)


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids * centroids).sum(1) / 2 - points @ centroids.T, axis=1)


class Tree:
    """Centroids of all nodes; node 0 is the root, and leaves have no children."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF, branches: int = BRANCHES):
        self.children: list[list[int]] = [[]]
        centroids, open_nodes = [points.mean(0)], [(0, points)]
        for node, mine in open_nodes:
            if len(mine) <= leaf:
                continue
            home = k_means(mine, min(branches, -(-len(mine) // leaf)))
            parts = [mine[home == c] for c in np.unique(home)]
            if len(parts) < 2:
                continue  # all points are alike
            for part in parts:
                self.children[node].append(len(centroids))
                open_nodes.append((len(centroids), part))
                centroids.append(part.mean(0))
                self.children.append([])
        self.centroids = np.array(centroids)
        self.leaves = sum(not c for c in self.children)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Leaf node that each point belongs to."""
        found, waiting = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            below = self.children[node]
            if not below:
                found[rows] = node
                continue
            home = nearest_centroid(points[rows], self.centroids[below])
            waiting.extend((below[c], rows[home == c]) for c in np.unique(home).tolist())
        return found

    def best_bins(self, queries: np.ndarray, most: int) -> list[list[int]]:
        """The first ``most`` leaves that each query meets, in order."""
        result = []
        for scores in -(queries @ self.centroids.T):
            scores, queue, met = scores.tolist(), [(0.0, 0)], []
            while queue and len(met) < most:
                node = heapq.heappop(queue)[1]
                for child in self.children[node]:
                    heapq.heappush(queue, (scores[child], child))
                if not self.children[node]:
                    met.append(node)
            result.append(met)
        return result


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    flat, lengths = column.flatten().to_numpy(zero_copy_only=False).astype(float), column.value_lengths().to_numpy()
    if (lengths == size).all():
        return flat.reshape(-1, size)
    made = np.zeros((len(column), size))
    made[np.arange(size) < lengths[:, None]] = flat
    return made


def best_matches(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int,
                 allowed: np.ndarray | None = None) -> list[tuple[int, int, float]]:
    """The ``k`` nearest points of each query other than itself: (place of the
    query, id, score). Equal vectors get equal scores. ``allowed`` tells which
    points a query may find."""
    found = []
    rough = queries @ points.T
    rough[query_ids[:, None] == ids] = -np.inf
    if allowed is not None:
        rough[~allowed] = -np.inf
    slack = 1e-12 * np.abs(queries).max(initial=0) * np.abs(points).max(initial=0) * points.shape[1]
    least = np.partition(rough, -k, axis=1)[:, -k] - slack if len(ids) > k else np.full(len(queries), -np.inf)
    for q, scores in enumerate(rough):
        near = np.flatnonzero((scores >= least[q]) & (scores > -np.inf))
        exact = (points[near] * queries[q]).sum(1)
        found.extend((q, int(ids[near[i]]), float(exact[i])) for i in np.lexsort((ids[near], -exact))[:k])
    return found


def _match_batch(query_ids: np.ndarray, found: list[tuple[int, int, float]]) -> pa.RecordBatch:
    place, ids, scores = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(query_ids[np.array(place, np.int64)], pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.float64())],
                                      names=["query_id", "vec_id", "score"])


def ranked(matches: DataFrame, k: int) -> DataFrame:
    return top_n(matches, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)


def exact_matches(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Neighbours of a few queries among all (vec_id, embedding), by comparing all."""

    def run(batches):
        for batch in batches:
            points = matrix(batch.column(1), queries.shape[1])
            yield _match_batch(query_ids, best_matches(queries, query_ids, points, batch.column(0).to_numpy(), k))

    return ranked(vectors.select("vec_id", "embedding").mapInArrow(run, "query_id long, vec_id long, score double"), k)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One row (vec_id, embedding) for each id with a vector that can be compared."""
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf"))) & F.exists(x, lambda v: v != 0)
    return vectors.where(F.col("vec_id").isNotNull() & usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(x).alias("embedding"))


def visits_needed(tree: Tree, vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
    """Leaves to visit so that they hold ``recall`` of the true neighbours."""
    homes = exact_matches(vectors, query_ids, queries, k).join(vectors.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()
    order = {q: {leaf: n for n, leaf in enumerate(met)} for q, met in zip(query_ids.tolist(), tree.best_bins(queries, tree.leaves))}
    turns = np.array([order[q][leaf] for q, leaf in homes])
    visits = 1
    while visits < tree.leaves and (turns < visits).mean() < recall:
        visits += 1
    return visits


def neighbours(vectors: DataFrame, is_query, k: int = NEIGHBOURS, recall: float = RECALL, sample: int = SAMPLE, shelf: int = SHELF) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows of each query.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on
    vec_id. The largest inner product is nearest, the smaller id wins a tie, and
    a query isn't its own neighbour. Vectors that are null, empty or zero, or
    have a null or non-finite component, take no part; shorter ones count as
    ending in zeros. Of rows that repeat an id, the one with the smallest
    vector counts. Rows without an id and other columns are ignored. An
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    table = stored(usable_vectors(vectors), "vectors")
    size = table.agg(F.max(F.size("embedding"))).first()[0]
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def some(rows: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
        picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).toArrow().combine_chunks().to_batches()
        if not picked:
            return np.zeros(0, np.int64), np.zeros((0, size))
        return picked[0].column("vec_id").to_numpy(), matrix(picked[0].column("embedding"), size)

    tree = Tree(some(table, sample)[1])
    shared_tree = shared_object(spark, tree)

    def with_leaf(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared_tree().leaf_of(matrix(batch.column(1), size)))], names=["vec_id", "embedding", "leaf"])

    vector_type = table.schema["embedding"].dataType.simpleString()
    # Of equal vectors, only those with the smallest ids can be among the nearest.
    first_copies = top_n(table, ["embedding"], [F.asc("vec_id")], k + 1).drop("rank")
    members = stored(first_copies.mapInArrow(with_leaf, f"vec_id long, embedding {vector_type}, leaf long"), "leaves")
    trial_ids, trials = some(table.where(is_query), TRIALS)
    if not len(trial_ids):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    visits = visits_needed(tree, members, trial_ids, trials, k, recall)

    # Number of the first shelf of each leaf, and how many it takes.
    sizes = np.zeros(len(tree.children), np.int64)
    for leaf, count in members.groupBy("leaf").count().collect():
        sizes[leaf] = count
    takes, first_shelf = np.maximum(-(-sizes // shelf), 1), np.zeros_like(sizes)
    number, room = -1, 0
    for leaf in np.flatnonzero(sizes).tolist():
        if sizes[leaf] > room:
            number, room = number + 1, shelf
        first_shelf[leaf] = number
        number, room = number + int(takes[leaf]) - 1, room - int(sizes[leaf]) if takes[leaf] == 1 else 0
    shelves = shared_object(spark, (first_shelf, takes, sizes))
    schema = f"shelf long, query_id long, vec_id long, embedding {vector_type}, leaves array<long>"
    names = ["shelf", "query_id", "vec_id", "embedding", "leaves"]

    def place_members(batches):
        first, takes, _ = shelves()
        for batch in batches:
            ids, leaf = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            slot = first[leaf] + (mixed(ids.astype(U64)) % takes[leaf].astype(U64)).astype(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1), pa.int32()), pa.array(leaf))
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.nulls(len(ids), pa.int64()), batch.column(0), batch.column(1), lists], names=names)

    def send_queries(batches):
        first, takes, sizes = shelves()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows, slots, lists = [], [], []
                for row, met in enumerate(shared_tree().best_bins(matrix(part.column(1), size), visits)):
                    goals: dict[int, list[int]] = {}
                    for leaf in met:
                        if sizes[leaf]:
                            for slot in range(first[leaf], first[leaf] + takes[leaf]):
                                goals.setdefault(slot, []).append(leaf)
                    rows += [row] * len(goals)
                    slots += goals
                    lists += goals.values()
                picked = part.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), picked.column(0), pa.nulls(len(rows), pa.int64()), picked.column(1), pa.array(lists, pa.list_(pa.int64()))], names=names)

    def search(batches):
        # A shelf's vectors come before the queries sent to it.
        now, held = None, []
        for batch in filter(len, batches):
            slot = batch.column(0).to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1], [True]])).tolist()
            for start, stop in zip(edges, edges[1:]):
                part = batch.slice(start, stop - start)
                if slot[start] != now:
                    now, held = slot[start], []
                news = part.slice(0, part.column(1).null_count)
                if len(news):
                    held.append((news.column(2).to_numpy(), matrix(news.column(3), size), news.column(4).flatten().to_numpy()))
                asked = part.slice(len(news))
                if not len(asked) or not held:
                    continue
                ids, points, leaf = (np.concatenate(x) for x in zip(*held))
                held = [(ids, points, leaf)]
                leaves, place = np.unique(leaf, return_inverse=True)
                for at in range(0, len(asked), 256):
                    some = asked.slice(at, 256)
                    lists = some.column(4)
                    wanted = np.zeros((len(some), len(leaves)), bool)
                    query, goal = np.repeat(np.arange(len(some)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
                    spot = np.minimum(np.searchsorted(leaves, goal), len(leaves) - 1)
                    met = leaves[spot] == goal
                    wanted[query[met], spot[met]] = True
                    query_ids = some.column(1).to_numpy()
                    yield _match_batch(query_ids, best_matches(matrix(some.column(3), size), query_ids, points, ids, k, wanted[:, place]))

    sent = members.mapInArrow(place_members, schema).unionByName(table.where(is_query).mapInArrow(send_queries, schema))
    matches = (sent.repartition("shelf").sortWithinPartitions("shelf", F.asc_nulls_first("query_id"))
               .mapInArrow(search, "query_id long, vec_id long, score double"))
    return ranked(matches, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every twentieth vector of the table ``embeddings`` among all."""
    return neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % QUERIES_EVERY == 0)
