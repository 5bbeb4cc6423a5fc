-- uses: graph_nodes, graph_edges
SELECT * FROM graph_edges
WHERE from_id IN (SELECT id FROM graph_nodes) AND to_id IN (SELECT id FROM graph_nodes)
