WITH signs AS (
    SELECT vec_id, [coalesce(x > 0 AND NOT isnan(x), false) FOR x IN embedding] AS bits
    FROM embeddings WHERE len(embedding) > 0
), apart AS (
    SELECT q.vec_id AS query_id, n.vec_id AS neighbour_id,
           len([1 FOR pair IN list_zip(q.bits, n.bits)
                IF coalesce(pair[1], false) <> coalesce(pair[2], false)]) AS distance
    FROM signs q JOIN signs n ON q.vec_id % 100 = 0 AND n.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INT AS rank,
       neighbour_id, distance
FROM apart
QUALIFY rank <= 10
