-- The distinct links between stored products.
link AS (
    SELECT DISTINCT s.asin, s.similar_asin, own.salesrank AS own_rank, other.title, other.salesrank
    FROM product_similar s
    JOIN product own ON own.asin = s.asin
    JOIN product other ON other.asin = s.similar_asin
),
neighbour AS (
    SELECT asin, similar_asin AS other FROM link WHERE asin <> similar_asin
    UNION
    SELECT similar_asin, asin FROM link WHERE asin <> similar_asin
)
