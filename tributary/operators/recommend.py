"""Item similarity over co-ratings, and matrix-factorization recommendations (ALS).

Users have far more pairs of ratings than ratings, so similarities are summed up where pairs arise
and only ratings are shuffled: items are cut into blocks of neighbouring ids, and every two blocks
meet in a tile, a task that holds the ratings of both and returns finished item pairs.  As each block
goes to many tiles, its ratings travel in compressed pieces.

``co_ratings`` lists the pairs themselves.  There, a user with very many ratings would put all of
their pairs in one task, so such users' rows are dealt to ``b`` chunks and each chunk pair (i, j)
becomes its own join key, spreading the user's pairs over ``b * b`` tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.relational import broadcast_if_small, global_rank, ranked_within, top_k
from tributary.session import ship_package, stored, use_checkpoint_dir

# Co-ratings of one tile and ratings of one block of items, about.
TILE_PAIRS = 200_000_000
BLOCK_ROWS = 4_000_000
# Ratings that are cut into pieces at once.
PIECE_ROWS = 1_000_000
# Co-ratings that a tile holds in memory at once, and bins in which they are counted first.
STEP_PAIRS = 500_000
BINS = 2 ** 18

# Users and items of one tile of predictions, and predictions that it holds in memory at once.
BLOCK_USERS = 10_000
BLOCK_ITEMS = 50_000
STEP_SCORES = 10_000_000

# Terms of the predictions from similar items that one tile sums up, pairs of similar items in it, about,
# and terms or predictions that it holds in memory at once.
TILE_TERMS = 200_000_000
BLOCK_SIMILAR = 2_000_000
STEP_TERMS = 500_000

# A user with more rating rows than this is split into chunks of about this many rows for
# the pair self-join, so one task handles at most about this many squared pairs.
HOT_USER_ROWS = 5_000


def co_ratings(ratings: DataFrame, hot_rows: int = HOT_USER_ROWS) -> DataFrame:
    """Every pair of one user's rating rows a, b with a.item_id < b.item_id as
    ``(item1, item2, x, y)``; duplicate rows and re-ratings give further pairs.

    No step gathers a user's rows in one task.  The few users with more than ``hot_rows`` rows are
    joined to the ratings under as many keys as there are tasks, and rows are dealt to chunks.
    """
    # The join multiplies rows, so its input is spread over a fixed number of tasks instead
    # of letting adaptive execution merge the (small) input into a few partitions.
    parts = max(int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                ratings.sparkSession.sparkContext.defaultParallelism * 4)
    r = ratings.select("user_id", "item_id", F.col("rating").cast("bigint").alias("rating"),
                       F.xxhash64(*ratings.columns).alias("_row"))
    r = r.withColumn("_deal", F.pmod("_row", F.lit(parts)))
    hot = (r.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hot_rows)
           .select("user_id", F.ceil(F.col("n") / hot_rows).cast("int").alias("_b"),
                   F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")).alias("_deal")))
    r = r.join(hot, ["user_id", "_deal"], "left").withColumn("_b", F.coalesce("_b", F.lit(1)))
    r = r.withColumn("_chunk", F.pmod(F.shiftright("_row", 20), F.col("_b")).cast("int"))
    # Side a pairs its chunk with every chunk of the user; side b does the converse, so each
    # pair of rows meets under exactly one key whatever chunks the rows fell into.
    a = r.select("user_id", F.col("item_id").alias("item1"), F.col("rating").alias("x"),
                 F.col("_chunk").alias("ca"), F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("cb"))
    b = r.select("user_id", F.col("item_id").alias("item2"), F.col("rating").alias("y"),
                 F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("ca"), F.col("_chunk").alias("cb"))
    keys = ["user_id", "ca", "cb"]
    return (a.repartition(parts, *keys).join(b.repartition(parts, *keys), keys).where(F.col("item1") < F.col("item2"))
            .select("item1", "item2", "x", "y"))


def _sums(keys: np.ndarray, values: list[np.ndarray], size: int) -> list[np.ndarray]:
    """The distinct keys in order, and the sum of each array of values for every key.

    Keys lie below ``size``, and the first values are above 0.  Only keys that are few for their range are sorted.
    """
    if size <= len(keys):
        sums = [np.bincount(keys, v, size) for v in values]
        found = np.flatnonzero(sums[0])
        return [found, *(v[found] for v in sums)]
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return [keys[first], *(np.add.reduceat(v[order], first) for v in values)]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ratings with their block as ``(block, ratings)``: compressed pieces, each with ratings of one block."""
    def cut(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in ("block", "user_id", "item_id")])
        blocks, starts = np.unique(rows["block"].to_numpy(), return_index=True)
        rows, pieces = rows.drop_columns("block"), []
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            piece = pa.BufferOutputStream()
            with pa.ipc.new_stream(piece, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(rows.slice(start, end - start).combine_chunks())
            pieces.append(piece.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(pieces, pa.binary())], ["block", "ratings"])

    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= PIECE_ROWS:
            yield cut(held)
            held = []
    if held:
        yield cut(held)


def _ratings_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ratings in pieces, each with the ``smaller`` and ``larger`` of its piece."""
    for batch in batches:
        for piece, *sides in zip(*(batch[c].to_pylist() for c in ("ratings", "smaller", "larger"))):
            for rows in pa.ipc.open_stream(piece):
                marks = [pa.array(np.full(rows.num_rows, side)) for side in sides]
                yield pa.RecordBatch.from_arrays([*rows.columns, *marks], [*rows.schema.names, "smaller", "larger"])


def _tile_similarity(batches: Iterator[pa.RecordBatch], min_score: float = -math.inf, min_pairs: int = 0) -> Iterator[pa.RecordBatch]:
    """Similarities of the item pairs of one tile above both limits, from its ratings.

    The ratings of the smaller items are taken item by item; each meets all ratings of its user for larger items.
    """
    held = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches if batch.num_rows]
    if not held:
        return
    user, item, rating, smaller, larger = (np.concatenate(c) for c in zip(*held))
    del held
    a, b = np.flatnonzero(smaller), np.flatnonzero(larger)
    if not len(a) or not len(b):
        return
    user = np.unique(user, return_inverse=True)[1]
    items, item = np.unique(item, return_inverse=True)
    # Each rating meets those of its user for larger items: a run of ``count`` ratings from ``start`` on.
    place = user * len(items) + item
    b = b[np.argsort(place[b], kind="stable")]
    start = np.searchsorted(place[b], place[a], "right")
    count = np.searchsorted(place[b], np.arange(1, user.max() + 2) * len(items))[user[a]] - start
    order = np.argsort(item[a], kind="stable")
    order = order[count[order] > 0]
    a, start, count = a[order], start[order], count[order]
    rating = rating.astype(float)
    item1, x, item2, y = item[a], rating[a], item[b], rating[b]
    del user, item, rating, smaller, larger, place, a, b, order
    least, width = item2.min(), item2.max() - item2.min() + 1
    item2 -= least
    before = np.concatenate([[0], np.cumsum(count)])
    high, open_sums = 0, None
    while high < len(item1):
        low, high = high, max(high + 1, int(np.searchsorted(before, before[high] + STEP_PAIRS, "right")) - 1)
        if high < len(item1) and item1[high] != item1[low]:
            # A step ends between two items, unless one item alone is too large for it.
            high = int(np.searchsorted(item1, item1[high]))
        goes_on = high < len(item1) and item1[high] == item1[low]
        n = count[low:high]
        other = np.repeat(start[low:high] - before[low:high] + before[low], n)
        other += np.arange(len(other))
        keys = item2[other]
        keys += np.repeat((item1[low:high] - item1[low]) * width, n)
        size = int((item1[high - 1] - item1[low] + 1) * width)
        xs = np.repeat(x[low:high], n)
        if min_pairs and not open_sums and not goes_on:
            # All co-ratings of a pair lie in one bin, so those in bins with too few belong to no pair above the limit.
            bins = keys if size <= len(keys) else keys & (BINS - 1)
            enough = np.bincount(bins) > min_pairs
            if not enough.any():
                continue
            kept = np.flatnonzero(enough[bins])
            keys, xs, other = keys[kept], xs[kept], other[kept]
        ys = y[other]
        found = _sums(keys, [np.ones(len(keys)), xs * ys, xs * xs, ys * ys], size)
        if open_sums:
            found = [np.concatenate(both) for both in zip(open_sums, found)]
            found = _sums(found[0], found[1:], size)
        open_sums = found if goes_on else None
        if goes_on:
            continue
        keys, pairs, sxy, sxx, syy = found
        norms = np.sqrt(sxx) * np.sqrt(syy)
        score = np.divide(sxy, norms, out=np.zeros(len(keys)), where=norms != 0)
        above = (score > min_score) & (pairs > min_pairs)
        keys, score, pairs = keys[above], score[above], pairs[above].astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (items[item1[low] + keys // width], items[least + keys % width], score, pairs)],
                                         ["item1", "item2", "score", "pairs"])


def item_cosine_similarity(ratings: DataFrame, tile_pairs: int = TILE_PAIRS, min_score: float = -math.inf, min_pairs: int = 0) -> DataFrame:
    """Per item pair: cosine of the co-rating vectors and the number of co-ratings; 0 when
    a norm is 0.  Only pairs strictly above both limits are returned, by default all.
    ``tile_pairs`` is the number of co-ratings that one task sums up, about."""
    spark = ratings.sparkSession
    ship_package(spark)
    r = ratings.dropna(subset=["user_id", "item_id"]).select(
        F.col("user_id").cast("bigint"), F.col("item_id").cast("bigint"), F.coalesce(F.col("rating").cast("bigint"), F.lit(0)).alias("rating"))
    n = F.col("count").cast("double")
    rows, pairs = r.groupBy("user_id").count().agg(F.sum(n), F.sum(n * n / 2)).first()
    tiles = max((pairs or 0) / tile_pairs, min((pairs or 0) / 100_000, spark.sparkContext.defaultParallelism * 4))
    blocks = max(1, math.ceil(math.sqrt(2 * tiles)), math.ceil((rows or 0) / BLOCK_ROWS))
    item = F.col("item_id").cast("double")
    cuts = [k / blocks for k in range(1, blocks)]
    bounds = sorted(set(r.select(item.alias("item")).approxQuantile("item", cuts, 0.1 / blocks))) if cuts else []
    block, other = F.col("block"), F.col("other")
    high = F.greatest(block, other)
    tile = F.shiftright(high * (high + 1), 1) + F.least(block, other)
    pieces = (r.withColumn("block", sum(((item > bound).cast("int") for bound in bounds), F.lit(0)))
              .mapInArrow(_pieces, "block int, ratings binary"))
    dealt = (pieces.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(len(bounds)))))
             .select("ratings", (block <= other).alias("smaller"), (block >= other).alias("larger"), tile.alias("tile"))
             .repartitionById((len(bounds) + 1) * (len(bounds) + 2) // 2, F.col("tile")).drop("tile"))
    return dealt.mapInArrow(lambda batches: _tile_similarity(_ratings_of(batches), min_score, min_pairs),
                            "item1 long, item2 long, score double, pairs long")


def item_similarity_for(ratings: DataFrame, item: int) -> DataFrame:
    """Pairs holding one item, from that item's raters only (a semi-join first)."""
    mine = ratings.where(F.col("item_id") == item).select(
        "user_id", F.col("rating").cast("double").alias("x"))
    others = ratings.join(mine.select("user_id").distinct(), "user_id", "left_semi").where(
        F.col("item_id") != item).select("user_id", F.col("item_id").alias("other"),
                                         F.col("rating").cast("double").alias("y"))
    sums = mine.join(others, "user_id").groupBy("other").agg(
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"), F.count(F.lit(1)).alias("pairs"))
    denom = F.sqrt("sxx") * F.sqrt("syy")
    score = F.when(denom == 0, F.lit(0.0)).otherwise(F.col("sxy") / denom)
    return sums.select(F.col("other").alias("similar_item"), score.alias("score"), "pairs")


def similar_items(sims: DataFrame, titles: DataFrame | None, min_score: float = 0.97, min_pairs: int = 50,
                  k: int = 10) -> DataFrame:
    """Pairs of one item strictly above both limits, best first, with the other item's title.

    ``sims`` holds ``(similar_item, score, pairs)`` for the chosen item.
    """
    kept = sims.where((F.col("score") > min_score) & (F.col("pairs") > min_pairs))
    ranked = top_k(kept, [F.col("score").desc(), F.col("pairs").desc(), F.col("similar_item").asc()], k)
    if titles is not None:
        t = broadcast_if_small(titles.select(F.col("item_id").alias("similar_item"), "title"))
        ranked = ranked.join(t, "similar_item", "left")
    return ranked


def similar_items_all(sims: DataFrame, min_score: float = 0.97, min_pairs: int = 50, k: int = 10) -> DataFrame:
    """For every item, its k most similar items above the limits."""
    kept = sims.where((F.col("score") > min_score) & (F.col("pairs") > min_pairs))
    return ranked_within(both_ways(kept), ["item_id"], [F.col("score").desc(), F.col("pairs").desc(),
                                             F.col("similar_item").asc()], k).select(
        "item_id", "rank", "similar_item", "score", "pairs")


def both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair of items under either of its items, from one pass over the pairs: item_id, similar_item, score and pairs."""
    def seen_from(item: str, other: str):
        return F.struct(F.col(item).alias("item_id"), F.col(other).alias("similar_item"), "score", "pairs")

    return pairs.select(F.inline(F.array(seen_from("item1", "item2"), seen_from("item2", "item1"))))


def recommend_unrated(ratings: DataFrame, sims: DataFrame, min_score: float = 0.97, min_pairs: int = 50, k: int = 10) -> DataFrame:
    """For every user the ``k`` best items that they never rated, predicted from their ratings of similar items.

    ``sims`` has item pairs as ``item_cosine_similarity`` gives them; those strictly above both limits
    count.  A prediction is the mean of the user's latest ratings of similar items, weighted by similarity.
    Returns user_id, rank, item_id, prediction and based_on, the number of those ratings.

    Ratings meet far more similar items than there are ratings, so predictions are summed up and ranked in tiles
    of some users and some items, and only ratings and pairs of items are shuffled.
    """
    ship_package(ratings.sparkSession)
    near = stored(both_ways(sims.where((F.col("score") > min_score) & (F.col("pairs") > min_pairs))), "similar_items")
    terms = broadcast_if_small(near.groupBy("item_id").agg(F.count("*").alias("terms")))
    known = ratings.dropna(subset=["user_id"]).join(terms, "item_id")
    m = max(1, math.ceil((known.agg(F.sum("terms")).first()[0] or 0) / TILE_TERMS))
    n = max(1, math.ceil(near.count() / BLOCK_SIMILAR))
    latest = known.groupBy("user_id", "item_id").agg(F.max(F.struct("ts", "rating"))["rating"].cast("double").alias("value"))
    tiles = _tiles(latest.select(F.col("user_id").cast("bigint").alias("id"), F.col("item_id").cast("bigint"), "value"),
                   near.select(F.col("similar_item").cast("bigint").alias("id"), F.col("item_id").cast("bigint"), F.col("score").alias("value")), m, n)
    best = tiles.mapInArrow(lambda batches: _unrated_of_tile(batches, k), "user_id long, item_id long, prediction double, based_on long")
    return ranked_within(best, ["user_id"], [F.desc("prediction"), F.desc("based_on"), "item_id"], k)


def _tiles(users: DataFrame, items: DataFrame, m: int, n: int) -> DataFrame:
    """Rows of users and of items, cut by ``id`` into ``m`` and ``n`` blocks: every two blocks meet in a partition of their own.

    Both have the same columns; ``is_user`` tells them apart.
    """
    def dealt(rows: DataFrame, own: int, others: int, is_user: bool) -> DataFrame:
        mine, other = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        placed = rows.select("*", F.lit(is_user).alias("is_user"), mine.alias("mine"), other.alias("other"))
        tile = F.col("mine") * n + F.col("other") if is_user else F.col("other") * n + F.col("mine")
        return placed.withColumn("tile", tile).drop("mine", "other")

    return dealt(users, m, n, True).union(dealt(items, n, m, False)).repartitionById(m * n, F.col("tile")).drop("tile")


def _unrated_of_tile(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best unrated items of one tile for each of its users, from their ratings and the items similar to those."""
    held = [[batch[c].to_numpy(zero_copy_only=False) for c in ("id", "item_id", "value", "is_user")] for batch in batches if batch.num_rows]
    if not held:
        return
    ids, item, value, is_user = (np.concatenate(c) for c in zip(*held))
    del held
    users, user = np.unique(ids[is_user], return_inverse=True)
    items, similar = np.unique(ids[~is_user], return_inverse=True)
    if not len(users) or not len(items):
        return
    order = np.argsort(user, kind="stable")
    user, rated, rating = user[order], item[is_user][order], value[is_user][order]
    order = np.argsort(item[~is_user], kind="stable")
    similar, score = similar[order], value[~is_user][order]
    # Each rating counts for the items similar to its own: a run of ``count`` pairs from ``start`` on.
    pairs_of = item[~is_user][order]
    start = np.searchsorted(pairs_of, rated)
    count = np.searchsorted(pairs_of, rated, "right") - start
    own = np.minimum(np.searchsorted(items, rated), len(items) - 1)
    offered = items[own] == rated
    first = np.searchsorted(user, np.arange(len(users) + 1))
    before = np.concatenate([[0], np.cumsum(count)])
    low = 0
    while low < len(users):
        high = int(np.searchsorted(before[first], before[first[low]] + STEP_TERMS, "right")) - 1
        high = min(max(low + 1, min(high, low + STEP_TERMS // len(items))), len(users))
        a, b = first[low], first[high]
        n, row, size = count[a:b], (user[a:b] - low) * len(items), (high - low) * len(items)
        pair = np.repeat(start[a:b] - before[a:b] + before[a], n)
        pair += np.arange(len(pair))
        place = similar[pair]
        place += np.repeat(row, n)
        term = score[pair]
        weight = np.bincount(place, term, size)
        term *= np.repeat(rating[a:b], n)
        total = np.bincount(place, term, size)
        based_on = np.bincount(place, minlength=size)
        weight[(row + own[a:b])[offered[a:b]]] = 0
        prediction = np.full(size, -np.inf)
        np.divide(total, weight, out=prediction, where=weight > 0)
        prediction = (np.floor(prediction * 1e6 + 0.5) / 1e6).reshape(high - low, -1)
        best_k = -min(k, len(items))
        least = np.partition(prediction, best_k, axis=1)[:, best_k, None]
        # Very many items may tie with the last one; at most k of them are wanted, those based on the most ratings.
        tied = np.where(prediction == least, based_on.reshape(prediction.shape), 0)
        wanted = (prediction > least) | (tied >= np.maximum(np.partition(tied, best_k, axis=1)[:, best_k, None], 1))
        place = np.flatnonzero(wanted & (prediction > -np.inf))
        # Items that tie with the last one are cut by the number of ratings, then by their ids.
        who, what, prediction, based_on = place // len(items), place % len(items), prediction.ravel()[place], based_on[place]
        order = np.lexsort((what, -based_on, -prediction, who))
        who, what, prediction, based_on = (v[order] for v in (who, what, prediction, based_on))
        best = np.arange(len(who)) - np.searchsorted(who, who) < k
        yield pa.RecordBatch.from_arrays([pa.array(v[best]) for v in (users[low + who], items[what], prediction, based_on)],
                                         ["user_id", "item_id", "prediction", "based_on"])
        low = high


def user_history(ratings: DataFrame, titles: DataFrame, user: int) -> DataFrame:
    """One user's ratings with titles."""
    mine = ratings.where(F.col("user_id") == user)
    return mine.join(broadcast_if_small(titles.select("item_id", "title")), "item_id", "left")


# ------------------------------------------------------------------------------------ ALS


@dataclass
class RatingsModel:
    """A factorization, and the numbers that stand in it for ids too large for an int.

    ``users`` and ``items`` have the columns ``id`` and ``number``; None where ids stand for themselves.
    """

    factors: ALSModel
    users: DataFrame | None = None
    items: DataFrame | None = None

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Rows with user_id and item_id, where present, as in the factorization; rows with other ids are left out."""
        for column, ids in (("user_id", self.users), ("item_id", self.items)):
            if column in rows.columns:
                rows = _as_numbers(rows, column, ids)
        return rows

    def save(self, path: str) -> None:
        """Save the factorization at ``path``, with the ids of its numbers in ``user_ids`` and ``item_ids`` there."""
        self.factors.write().overwrite().save(path)
        for name, ids in (("user_ids", self.users), ("item_ids", self.items)):
            if ids is not None:
                ids.write.parquet(f"{path}/{name}")


def _as_numbers(rows: DataFrame, column: str, ids: DataFrame | None) -> DataFrame:
    if ids is None:
        return rows.withColumn(column, F.col(column).try_cast("int")).dropna(subset=[column])
    return rows.withColumnRenamed(column, "id").join(ids, "id").drop("id").withColumnRenamed("number", column)


def _numbers(ratings: DataFrame, column: str) -> DataFrame:
    ids = global_rank(ratings.select(F.col(column).alias("id")).dropna().distinct(), ["id"], "number")
    return ids.select("id", F.col("number").cast("int").alias("number"))


def als_train(ratings: DataFrame, rank: int = 10, iterations: int = 6, reg: float = 0.01,
              seed: int = 42) -> RatingsModel:
    """Explicit-feedback ALS on (user_id, item_id, rating).  ALS takes ids that fit in an int; where a
    column has larger ones, its ids are numbered."""
    use_checkpoint_dir(ratings.sparkSession)
    columns = ("user_id", "item_id")
    most = ratings.agg(*(F.max(F.greatest(F.col(c), -1 - F.col(c))) for c in columns)).first()
    users, items = (_numbers(ratings, c) if n is not None and n >= 2 ** 31 else None for c, n in zip(columns, most))
    data = ratings.select(*columns, F.col("rating").cast("float").alias("rating"))
    for column, ids in zip(columns, (users, items)):
        data = data.withColumn(column, F.col(column).cast("int")) if ids is None else _as_numbers(data, column, ids)
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol="user_id", itemCol="item_id",
              ratingCol="rating", implicitPrefs=False, coldStartStrategy="drop", checkpointInterval=2)
    return RatingsModel(als.fit(data), users, items)


def _with_ids(out: DataFrame, model: RatingsModel) -> DataFrame:
    """Recommendations with the ids of the ratings instead of the numbers in the factorization."""
    for column, ids in (("user_id", model.users), ("item_id", model.items)):
        if ids is not None:
            out = out.withColumnRenamed(column, "number").join(ids, "number").drop("number").withColumnRenamed("id", column)
    return out.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("rank").cast("int").alias("rank"), F.col("item_id").cast("bigint").alias("item_id"), "prediction")


def als_recommend(model: RatingsModel, users: DataFrame, k: int = 10) -> DataFrame:
    """Top-k predicted items per user in ``users(user_id)``; rated items are not removed."""
    subset = model.numbered(users.select("user_id")).select(F.col("user_id").alias("id"))
    return _best_items(model, model.factors.userFactors.join(subset, "id", "left_semi"), k)


def _best_of_tile(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best items of one tile for each of its users, from the factors of both."""
    held = [[batch["id"].to_numpy(), batch["is_user"].to_numpy(zero_copy_only=False), batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)]
            for batch in batches if batch.num_rows]
    if not held:
        return
    ids, is_user, factors = (np.concatenate(c) for c in zip(*held))
    users, wanted, items, offered = ids[is_user], factors[is_user], ids[~is_user], factors[~is_user].T.copy()
    if not len(users) or not len(items):
        return
    k, step = min(k, len(items)), max(1, STEP_SCORES // len(items))
    # The best of each group of items: the k-th of these is no better than the k-th of all items, and found sooner.
    size = max(1, len(items) // (50 * k))
    groups = len(items) // size
    for low in range(0, len(users), step):
        scores = wanted[low:low + step] @ offered
        tops = scores[:, :groups * size].reshape(-1, size, groups).max(axis=1)
        least = np.partition(tops, -k, axis=1)[:, -k]
        user, item = np.nonzero(scores >= least[:, None])
        # Summed up anew, so that a prediction doesn't depend on the others in its tile.
        score = (wanted[low + user] * offered.T[item]).sum(axis=1)
        # Items that tie with the last one are cut by their ids.
        order = np.lexsort((items[item], -score, user))
        user, item, score = user[order], item[order], score[order]
        best = np.arange(len(user)) - np.searchsorted(user, user) < k
        yield pa.RecordBatch.from_arrays([pa.array(users[low:low + step][user[best]]), pa.array(items[item[best]]), pa.array(score[best])],
                                         ["user_id", "item_id", "rating"])


def als_recommend_all(model: RatingsModel, k: int = 10) -> DataFrame:
    """Top-k predicted items for every user; rated items are not removed."""
    return _best_items(model, model.factors.userFactors, k)


def _best_items(model: RatingsModel, users: DataFrame, k: int) -> DataFrame:
    """Top-k predicted items for users given by their factors.

    Users and items are cut into blocks, and each task scores the items of one block for the users of another.
    """
    items = model.factors.itemFactors
    ship_package(users.sparkSession)
    m, n = (max(1, math.ceil(factors.count() / rows)) for factors, rows in ((users, BLOCK_USERS), (items, BLOCK_ITEMS)))
    tiles = _tiles(users.select("id", "features"), items.select("id", "features"), m, n)
    best = tiles.mapInArrow(lambda batches: _best_of_tile(batches, k), "user_id int, item_id int, rating float")
    ranked = ranked_within(best, ["user_id"], [F.desc("rating"), "item_id"], k)
    return _with_ids(ranked.select("user_id", "rank", "item_id", F.col("rating").cast("double").alias("prediction")), model)


def rmse(model: RatingsModel, rows: DataFrame) -> DataFrame:
    """Scored rows, RMSE of the model and of the mean rating of the training rows."""
    pred = model.factors.transform(model.numbered(rows.select("user_id", "item_id", F.col("rating").cast("double").alias("rating"))))
    return pred.agg(F.count(F.lit(1)).alias("scored_rows"),
                    F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"))
