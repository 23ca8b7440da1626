"""MinHash LSH for Jaccard similarity of rater sets, and the exact ground truth.

Signatures are one hash aggregation: per video, the minimum of each affine hash
over its raters. Minima combine map-side, so a hot video costs no more than any
other. Bands are exploded rows; candidates meet on an equi-join of
(band, band values), salted for hot buckets, and are verified exactly before
the threshold is applied, so precision is always 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corater.functions.hashing import (
    affine_hash,
    small_minhash_coefficients,
    seeded_minhash_coefficients,
)
from corater.operators.pairs import (
    DEFAULT_HOT_ROWS,
    co_rating_counts,
    common_users,
    distinct_interactions,
    item_sizes,
    jaccard_of,
    one_row,
    pairs_within_groups,
    thresholded_common_users,
)
from corater.operators.rare_users import similar_item_counts


def minhash_coefficients(family: str = "small", num_hashes: int = 20, seed: int = 1):
    """Hash coefficients of a MinHash family: ``"small"`` or ``"seeded"``."""
    if family == "small":
        return small_minhash_coefficients(num_hashes)
    if family == "seeded":
        return seeded_minhash_coefficients(num_hashes, seed)
    raise ValueError(f"unknown MinHash family {family!r}")


def minhash_signatures(
    interactions: DataFrame,
    family: str = "small",
    num_hashes: int = 20,
    seed: int = 1,
    item: str = "video_id",
    user: str = "user_id",
) -> DataFrame:
    """Per item, the array of minimum hash values over its users.

    Repeated (item, user) rows change nothing, since a minimum ignores them.
    """
    coeffs = minhash_coefficients(family, num_hashes, seed)
    mins = [F.min(affine_hash(F.col(user), a, b, m)).alias(f"_h{p}") for p, (a, b, m) in enumerate(coeffs)]
    return (
        interactions.filter(F.col(user).isNotNull())
        .groupBy(item)
        .agg(*mins)
        .select(item, F.array(*[F.col(f"_h{p}") for p in range(len(coeffs))]).alias("signature"))
    )


def lsh_bands(signatures: DataFrame, bands: int = 10, item: str = "video_id") -> DataFrame:
    """Cut signatures into ``bands`` bands numbered by position.

    Returns ``item, band, band_key`` where ``band_key`` is the array of the
    band's values, and for two-value bands also ``value_1, value_2``.
    """
    sig = F.col("signature")
    length = F.size(sig)
    entries = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.struct(
            j.alias("band"),
            F.slice(sig, j * (length / bands).cast("int") + 1, (length / bands).cast("int")).alias(
                "band_key"
            ),
        ),
    )
    out = signatures.select(item, F.inline(entries))
    return out


def band_keys(signatures: DataFrame, bands: int = 10) -> DataFrame:
    """Two-value bands as columns: ``video_id, band, value_1, value_2``."""
    return lsh_bands(signatures, bands).select(
        "video_id",
        F.col("band").cast("int").alias("band"),
        F.col("band_key")[0].alias("value_1"),
        F.col("band_key")[1].alias("value_2"),
    )


def lsh_bucket_sizes(bands: DataFrame) -> DataFrame:
    """Buckets (band, band values) holding at least two videos, with pair counts."""
    return (
        bands.groupBy("band", "value_1", "value_2")
        .agg(F.countDistinct("video_id").alias("videos"))
        .filter(F.col("videos") >= 2)
        .withColumn("pairs", (F.col("videos") * (F.col("videos") - 1) / 2).cast("long"))
    )


def lsh_candidate_pairs(
    bands: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS, item: str = "video_id"
) -> DataFrame:
    """Distinct pairs sharing at least one bucket, with how many bands match.

    ``bands`` has ``item, band, band_key``; a video whose bands repeat the
    same values is still one row per band, so it never pairs with itself.
    """
    pairs = pairs_within_groups(
        bands.select(item, "band", "band_key"), ["band", "band_key"], item, hot_rows=hot_rows
    )
    return pairs.groupBy(F.col("item_a").alias("video_a"), F.col("item_b").alias("video_b")).agg(
        F.count(F.lit(1)).cast("int").alias("bands")
    )


def jaccard_scores(candidates: DataFrame, interactions: DataFrame) -> DataFrame:
    """Exact Jaccard of candidate pairs: common, union size and similarity."""
    scored = common_users(candidates, interactions)
    return scored.select(
        "video_a",
        "video_b",
        F.col("common").cast("long"),
        (F.col("raters_a") + F.col("raters_b") - F.col("common")).cast("long").alias("union_size"),
        jaccard_of(F.col("common"), F.col("raters_a"), F.col("raters_b")).alias("similarity"),
    )


def jaccard_similar_items(
    ratings: DataFrame,
    threshold: float = 0.5,
    num_hashes: int = 20,
    bands: int = 10,
    family: str = "small",
    seed: int = 1,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Whole MinHash LSH job: pairs with Jaccard >= ``threshold`` among candidates."""
    interactions = distinct_interactions(ratings)
    sigs = minhash_signatures(interactions, family, num_hashes, seed)
    candidates = lsh_candidate_pairs(lsh_bands(sigs, bands), hot_rows=hot_rows)
    return jaccard_at_least(candidates, interactions, threshold)


def jaccard_at_least(candidates: DataFrame, interactions: DataFrame, threshold: float) -> DataFrame:
    """Candidate pairs whose exact Jaccard similarity reaches ``threshold``."""
    scored = thresholded_common_users(candidates, interactions, threshold)
    return scored.select(
        "video_a",
        "video_b",
        jaccard_of(F.col("common"), F.col("raters_a"), F.col("raters_b")).alias("similarity"),
    ).filter(F.col("similarity") >= F.lit(threshold))


def jaccard_similar_exact(
    ratings: DataFrame, threshold: float = 0.5, hot_rows: int | None = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Every pair with Jaccard >= ``threshold``, found through each video's rarest raters."""
    counts = similar_item_counts(distinct_interactions(ratings), threshold, hot_rows=hot_rows)
    return (
        counts.select(
            "video_a",
            "video_b",
            jaccard_of(F.col("common"), F.col("raters_a"), F.col("raters_b")).alias("similarity"),
        )
        .filter(F.col("similarity") >= F.lit(threshold))
    )


def top_k_similar(pairs: DataFrame, k: int) -> DataFrame:
    """Per video, its ``k`` most similar others (ties to the smaller id).

    ``pairs`` are unordered ``video_a < video_b`` with ``similarity``. The
    ``row_number() <= k`` filter becomes a group limit on both sides of the
    shuffle, so a video with many neighbours keeps only ``k`` rows per task.
    """
    both = pairs.select(
        F.col("video_a").alias("video_id"), F.col("video_b").alias("neighbor_id"), "similarity"
    ).unionByName(
        pairs.select(
            F.col("video_b").alias("video_id"), F.col("video_a").alias("neighbor_id"), "similarity"
        )
    )
    w = Window.partitionBy("video_id").orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    return both.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def jaccard_all_corated(ratings: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Jaccard of every pair with a common rater."""
    counts = co_rating_counts(distinct_interactions(ratings), hot_rows=hot_rows)
    return counts.select(
        "video_a",
        "video_b",
        jaccard_of(F.col("common"), F.col("raters_a"), F.col("raters_b")).alias("similarity"),
    )


def most_similar_to_most_rated(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` videos most Jaccard-similar to the video with the most raters.

    Only the query video's raters are joined, so the cost is the rows of the
    videos they rated, not all pairs.
    """
    interactions = distinct_interactions(ratings)
    sizes = item_sizes(interactions)
    query = sizes.orderBy(F.desc("n"), F.asc("video_id")).limit(1).select(
        F.col("video_id").alias("query_id"), F.col("n").alias("n_query")
    )
    query_users = interactions.join(
        F.broadcast(query), interactions.video_id == query.query_id
    ).select("user_id", "query_id", "n_query")
    shared = (
        interactions.join(query_users, "user_id")
        .filter(F.col("video_id") != F.col("query_id"))
        .groupBy("query_id", "n_query", "video_id")
        .agg(F.count(F.lit(1)).alias("common"))
        .join(sizes, "video_id")
    )
    w = Window.partitionBy("video_id").orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    return (
        shared.select(
            F.col("query_id").alias("video_id"),
            F.col("video_id").alias("neighbor_id"),
            jaccard_of(F.col("common"), F.col("n_query"), F.col("n")).alias("similarity"),
        )
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
    )


BAND_SETTINGS = [(20, 1), (10, 2), (5, 4), (4, 5), (2, 10)]


def lsh_band_sweep(
    ratings: DataFrame,
    settings=BAND_SETTINGS,
    threshold: float = 0.5,
    family: str = "small",
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Candidates, verified finds and recall for several band layouts.

    Signatures and the exact truth are computed once; each layout adds one
    band explode and one bucket join.
    """
    interactions = distinct_interactions(ratings)
    sigs = minhash_signatures(interactions, family, 20)
    truth = jaccard_similar_exact(ratings, threshold, hot_rows)
    truth_count = truth.agg(F.count(F.lit(1)))
    rows = None
    for n_bands, rows_per_band in settings:
        cands = lsh_candidate_pairs(lsh_bands(sigs, n_bands), hot_rows=hot_rows)
        found = cands.join(truth, ["video_a", "video_b"], "left_semi")
        row = (
            one_row(
                {
                    "candidates": cands.agg(F.count(F.lit(1))),
                    "found": found.agg(F.count(F.lit(1))),
                    "truth": truth_count,
                }
            )
            .select(
                F.lit(n_bands).cast("int").alias("bands"),
                F.lit(rows_per_band).cast("int").alias("rows_per_band"),
                F.col("candidates").cast("long"),
                F.col("found").cast("long"),
                F.col("truth").cast("long"),
                F.when(F.col("truth") > 0, F.col("found") / F.col("truth")).alias("recall"),
            )
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows
