-- The stored trees with one row per node.
SELECT model_id, tree_no, unnest(range(len(nodes))) AS place, unnest(nodes, recursive := true)
FROM model_trees
