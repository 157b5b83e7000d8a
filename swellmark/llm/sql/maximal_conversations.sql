-- The conversations that no other one continues, rendered. Holds for unique turn numbers and texts without marks.
WITH rendered AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(concat('<|im_start|>', coalesce(role, 'unknown'), chr(10), text, '<|im_end|>', chr(10)), ''
            ORDER BY turn NULLS FIRST) AS text
    FROM (SELECT DISTINCT conv_id, turn, role, text FROM conversations)
    GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, n_turns, count(*) AS n_copies, text
FROM rendered AS own
WHERE NOT EXISTS (FROM rendered AS other WHERE other.n_turns > own.n_turns AND starts_with(other.text, own.text))
GROUP BY n_turns, text
