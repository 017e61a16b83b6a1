WITH RECURSIVE points AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), seeds AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster
    FROM points WHERE dimension = 1 QUALIFY cluster < 16
), rounds AS (
    SELECT 0 AS done, cluster, dimension, x AS centre FROM seeds JOIN points USING (vec_id)
    UNION ALL (
        WITH nearest AS (
            SELECT vec_id, cluster FROM points JOIN rounds USING (dimension) GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sum((x - centre) * (x - centre)), cluster) = 1
        ), means AS (
            SELECT cluster, dimension, floor(sum(x) / count(*))::BIGINT AS mean
            FROM nearest JOIN points USING (vec_id) GROUP BY cluster, dimension
        )
        SELECT done + 1, cluster, dimension, coalesce(mean, centre)
        FROM rounds LEFT JOIN means USING (cluster, dimension) WHERE done < 3
    )
), members AS (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance,
        sha256(string_agg(centre, ',' ORDER BY dimension)) AS centroid_sha256
    FROM points JOIN rounds USING (dimension) WHERE done = 3 GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM members
