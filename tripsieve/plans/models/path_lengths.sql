-- The leaf in which each list lands in each tree, its path length, and the usual one of a whole tree.
-- The decimal makes sums exact, so that equally long paths tie.
-- uses: tree_paths
SELECT features, model_id, tree_no, node_no, threshold,
    node_depth + usual[1]::DECIMAL(18, 13) AS path_length, usual[2] AS usual_length
FROM (
    SELECT *,
        [if(n <= 2, n - 1, 2 * (ln(n - 1) + 0.5772156649) - 2 * (n - 1) / n) FOR n IN [node_size, sample_size]] AS usual
    FROM tree_paths JOIN models USING (model_id)
    WHERE is_leaf)
