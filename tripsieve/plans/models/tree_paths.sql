-- Every node that each distinct list in "vectors" passes in each tree of "models".
WITH RECURSIVE paths AS (
    SELECT features, node.*
    FROM (SELECT DISTINCT features FROM vectors), forest_nodes AS node
    WHERE node_no = 1 AND model_id IN (SELECT model_id FROM models)
    UNION ALL
    SELECT features, child.*
    FROM paths AS parent
    JOIN forest_nodes AS child
      ON child.model_id = parent.model_id
     AND child.tree_no = parent.tree_no
     AND child.node_no = 2 * parent.node_no + (features[parent.feature_no + 1] > parent.split_value)::INTEGER)
SELECT *, feature_no IS NULL OR split_value IS NULL AS is_leaf FROM paths
