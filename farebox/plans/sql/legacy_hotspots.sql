-- Getis-Ord score of every cell of the grid, with neighbours found by a join.
WITH grid AS (
    SELECT x, y FROM range(128) a(x), range(128) b(y)
), counts AS (
    SELECT floor((Start_Lon + 74.25) * 256) AS x, floor((Start_Lat - 40.5) * 256) AS y, count(*) AS n
    FROM yellow_legacy_trips
    WHERE Start_Lon >= -74.25 AND Start_Lon < -73.75 AND Start_Lat >= 40.5 AND Start_Lat < 41
    GROUP BY ALL
), cells AS (
    SELECT x, y, coalesce(n, 0) AS pickups FROM grid LEFT JOIN counts USING (x, y)
), overall AS (
    SELECT count(*) AS n, avg(pickups) AS m, stddev_pop(pickups) AS s FROM cells
), blocks AS (
    SELECT c.x, c.y, c.pickups, count(*) AS k, sum(d.pickups) AS t
    FROM cells c JOIN cells d ON d.x BETWEEN c.x - 1 AND c.x + 1 AND d.y BETWEEN c.y - 1 AND c.y + 1
    GROUP BY ALL
)
SELECT x / 256 - 74.25 AS lon, y / 256 + 40.5 AS lat, pickups::BIGINT AS pickups,
       CASE WHEN s > 0 THEN (t - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS score
FROM blocks, overall
