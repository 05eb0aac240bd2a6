-- Answer rates spread over the graph in three degree-normalised layers.
WITH links AS (
    SELECT * FROM train_attempts
    WHERE correct IN (0, 1) AND user_id IS NOT NULL AND item_id IS NOT NULL
), arcs AS (
    SELECT 'user' || user_id AS node, 'item' || item_id AS neighbour, correct FROM links
    UNION ALL
    SELECT 'item' || item_id, 'user' || user_id, correct FROM links
), nodes_0 AS (
    SELECT node, count(DISTINCT neighbour) AS degree, avg(correct) AS layer_0
    FROM arcs
    GROUP BY node
), weights AS (
    SELECT DISTINCT arcs.node AS target, neighbour AS node, 1 / sqrt(a.degree * b.degree) AS weight
    FROM arcs JOIN nodes_0 a ON a.node = arcs.node JOIN nodes_0 b ON b.node = arcs.neighbour
), nodes_1 AS (
    SELECT target AS node, sum(weight * layer_0) AS layer_1
    FROM weights JOIN nodes_0 USING (node)
    GROUP BY target
), nodes_2 AS (
    SELECT target AS node, sum(weight * layer_1) AS layer_2
    FROM weights JOIN nodes_1 USING (node)
    GROUP BY target
), nodes_3 AS (
    SELECT target AS node, sum(weight * layer_2) AS layer_3
    FROM weights JOIN nodes_2 USING (node)
    GROUP BY target
)
SELECT left(node, 4) AS node_type, substr(node, 5) AS node_id, degree,
    layer_0, layer_1, layer_2, layer_3, (layer_0 + layer_1 + layer_2 + layer_3) / 4 AS smoothed
FROM nodes_0 JOIN nodes_1 USING (node) JOIN nodes_2 USING (node) JOIN nodes_3 USING (node)
