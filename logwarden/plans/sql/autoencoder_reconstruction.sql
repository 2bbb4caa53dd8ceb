-- Stored network applied to every client's scaled features (DuckDB dialect). Uses scaled_features.
-- Layer k gives output_j = activation(sum_i input_i * weights[i][j] + bias[j]).
WITH RECURSIVE forward(ip, layer, x) AS (
    SELECT ip, 0, scaled FROM scaled_features
    UNION ALL
    SELECT
        f.ip,
        l.layer,
        list_transform(
            range(1, len(l.bias) + 1),
            lambda j: CASE
                WHEN l.activation = 'relu' THEN greatest(
                    0.0,
                    list_sum(list_transform(range(1, len(f.x) + 1), lambda i: f.x[i] * l.weights[i][j])) + l.bias[j]
                )
                ELSE list_sum(list_transform(range(1, len(f.x) + 1), lambda i: f.x[i] * l.weights[i][j])) + l.bias[j]
            END
        )
    FROM forward f
    JOIN saved_layers l ON l.layer = f.layer + 1
)
SELECT s.ip, s.scaled, f.x AS reconstruction
FROM scaled_features s
JOIN forward f ON f.ip = s.ip AND f.layer = (SELECT max(layer) FROM saved_layers)
