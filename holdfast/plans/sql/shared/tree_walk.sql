-- Walks each id of inputs (id, feature, x) down each of used_trees; an absent feature is 0.
tree_nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true)
    FROM used_trees
),
walk AS (
    SELECT id, unnest((SELECT list(tree_id) FROM used_trees)) AS tree_id, 0 AS place
    FROM (SELECT DISTINCT id FROM inputs)
    UNION ALL
    SELECT
        walk.id,
        tree_id,
        if(
            CASE
                WHEN inputs.id IS NULL THEN 0 < threshold
                WHEN x IS NULL OR isnan(x) THEN missing_left
                ELSE x < threshold
            END,
            left_child,
            right_child
        )
    FROM walk
    JOIN tree_nodes USING (tree_id, place)
    LEFT JOIN inputs ON inputs.id = walk.id AND inputs.feature = tree_nodes.feature
    WHERE tree_nodes.feature IS NOT NULL
),
probabilities AS (
    SELECT id, model_name, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS probability
    FROM walk JOIN tree_nodes USING (tree_id, place) JOIN used_trees USING (tree_id)
    GROUP BY id, model_name
)
