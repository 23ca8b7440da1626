"""Shared SQL building blocks for the plain-SQL definitions of the queries.

Each query module keeps, beside its Spark code, a SQL text that states what the
query returns in the most direct way (no pruning, no salting). The tests run
those texts in DuckDB over the same tables and compare. Views are named after
the tables: ``video_ratings``, ``heldout_ratings``, ``watch_events``, ...
"""

CLEAN_CTE = """
clean AS (
  SELECT user_id, video_id, avg(rating) AS rating, count(*) AS n_rows,
         max(rated_at) AS last_rated_at
  FROM video_ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY user_id, video_id
)"""

TRAIN_CTE = (
    CLEAN_CTE
    + """,
train AS (
  SELECT c.user_id, c.video_id, c.rating FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM heldout_ratings h
                    WHERE h.user_id = c.user_id AND h.video_id = c.video_id)
),
targets AS (SELECT DISTINCT user_id, video_id FROM heldout_ratings),
truth AS (SELECT user_id, video_id, avg(rating) AS rating FROM heldout_ratings GROUP BY 1, 2),
ustats AS (
  SELECT user_id, count(*) AS n, sum(rating) AS total, sum(rating) / count(*) AS mean
  FROM train GROUP BY user_id
),
vstats AS (
  SELECT video_id, count(*) AS n, sum(rating) AS total, sum(rating) / count(*) AS mean
  FROM train GROUP BY video_id
)"""
)

# Raters: distinct (video, user) of the whole log, whatever the rating.
RATERS_CTE = """
raters AS (SELECT DISTINCT video_id, user_id FROM video_ratings),
sizes AS (SELECT video_id, count(*) AS n FROM raters GROUP BY video_id)"""

CORATED_CTE = (
    RATERS_CTE
    + """,
corated AS (
  SELECT a.video_id AS video_a, b.video_id AS video_b, count(*) AS common
  FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.video_id < b.video_id
  GROUP BY 1, 2
),
scored AS (
  SELECT c.video_a, c.video_b, c.common, sa.n AS raters_a, sb.n AS raters_b,
         c.common / (sa.n + sb.n - c.common) AS jaccard,
         c.common / sqrt(sa.n * sb.n) AS cosine
  FROM corated c JOIN sizes sa ON sa.video_id = c.video_a JOIN sizes sb ON sb.video_id = c.video_b
)"""
)


def minhash_bands_cte(source: str, coefficients: list[tuple[int, int, int]] | None = None) -> str:
    """MinHash signature positions and two-value bands over ``source`` raters.

    ``coefficients`` are ``(a, b, m)`` per position; the default is the small
    correlated family. Keys are reduced modulo m first, as in the Spark code.
    """
    coefficients = coefficients or [(22 - p, 20 - p, 2777) for p in range(20)]
    positions = ",\n    ".join(
        f"min(((((user_id % {m}) + {m}) % {m}) * {a}::BIGINT + {b}) % {m}) AS h{p}"
        for p, (a, b, m) in enumerate(coefficients)
    )
    bands = "\n  UNION ALL ".join(
        f"SELECT video_id, {j} AS band, h{2 * j} AS value_1, h{2 * j + 1} AS value_2 FROM sigs"
        for j in range(10)
    )
    return f"""
lsh_raters AS ({source}),
sigs AS (
  SELECT video_id,
    {positions}
  FROM lsh_raters GROUP BY video_id
),
bands AS (
  {bands}
),
candidates AS (
  SELECT a.video_id AS video_a, b.video_id AS video_b, count(*) AS bands
  FROM bands a JOIN bands b
    ON a.band = b.band AND a.value_1 = b.value_1 AND a.value_2 = b.value_2
   AND a.video_id < b.video_id
  GROUP BY 1, 2
),
lsh_sizes AS (SELECT video_id, count(*) AS n FROM lsh_raters GROUP BY video_id),
lsh_scored AS (
  SELECT c.video_a, c.video_b, c.bands,
         (SELECT count(*) FROM lsh_raters x JOIN lsh_raters y ON x.user_id = y.user_id
          WHERE x.video_id = c.video_a AND y.video_id = c.video_b) AS common,
         sa.n AS n_a, sb.n AS n_b
  FROM candidates c JOIN lsh_sizes sa ON sa.video_id = c.video_a
  JOIN lsh_sizes sb ON sb.video_id = c.video_b
),
lsh_pairs AS (
  SELECT video_a, video_b, common / (n_a + n_b - common) AS similarity
  FROM lsh_scored WHERE common / (n_a + n_b - common) >= 0.5
)"""


REPORT_SELECT = """
SELECT count(*)::BIGINT AS scored,
       count(*) FILTER (WHERE e >= 0 AND e < 1)::BIGINT AS b0,
       count(*) FILTER (WHERE e >= 1 AND e < 2)::BIGINT AS b1,
       count(*) FILTER (WHERE e >= 2 AND e < 3)::BIGINT AS b2,
       count(*) FILTER (WHERE e >= 3 AND e < 4)::BIGINT AS b3,
       count(*) FILTER (WHERE e >= 4)::BIGINT AS b4,
       sqrt(avg(e * e)) AS rmse
FROM (SELECT round(abs(p.prediction - t.rating), 9) AS e
      FROM preds p JOIN truth t USING (user_id, video_id)
      WHERE p.prediction IS NOT NULL AND NOT isnan(p.prediction))"""

USABLE_VECTORS_CTE = """
usable AS (
  SELECT video_id, embedding,
         sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
  FROM video_vectors
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
    AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
)"""
