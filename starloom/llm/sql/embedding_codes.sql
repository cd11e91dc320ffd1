WITH RECURSIVE
components AS (
    SELECT
        vec_id, label,
        (place - 1) // (len(embedding) // 8) AS part,
        place,
        floor(4096 * embedding[place]::DOUBLE)::BIGINT AS value
    FROM (SELECT *, unnest(range(1, len(embedding) + 1)) AS place FROM embeddings)
    WHERE list_count(embedding) = len(embedding) AND isfinite(list_sum(embedding))
),
seeds AS (
    SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry
    FROM (SELECT DISTINCT vec_id FROM components) QUALIFY entry < 16
),
codebooks AS (
    SELECT 0 AS step, part, entry, place, value AS centre FROM components JOIN seeds USING (vec_id)
    UNION ALL (
        WITH nearest AS (
            SELECT vec_id, part, entry
            FROM components JOIN codebooks USING (part, place)
            GROUP BY vec_id, part, entry
            QUALIFY row_number() OVER (
                PARTITION BY vec_id, part ORDER BY sum((value - centre) * (value - centre)), entry
            ) = 1
        ),
        means AS (
            SELECT part, entry, place, floor(sum(value) / count(*))::BIGINT AS mean
            FROM components JOIN nearest USING (vec_id, part)
            GROUP BY part, entry, place
        )
        SELECT step + 1, part, entry, place, coalesce(mean, centre)
        FROM codebooks LEFT JOIN means USING (part, entry, place)
        WHERE step < 6
    )
),
final AS (FROM codebooks WHERE step = 6),
assigned AS (
    SELECT vec_id, label, part, entry, sum((value - centre) * (value - centre)) AS distance
    FROM components JOIN final USING (part, place)
    GROUP BY vec_id, label, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)
SELECT
    vec_id,
    string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place)) FROM final)
        AS codebooks_sha256
FROM assigned
GROUP BY vec_id, label
