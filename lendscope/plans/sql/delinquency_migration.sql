WITH statuses AS (SELECT unnest(['X', 'C', '0', '1', '2', '3', '4', '5']) AS name, unnest(range(8)) AS place),
m AS (
    SELECT SK_ID_BUREAU, MONTHS_BALANCE, max(place) AS place
    FROM bureau_balance JOIN statuses ON STATUS = name GROUP BY ALL
), moved AS (
    SELECT a.place AS f, b.place AS t, count(*) AS moves
    FROM m a JOIN m b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1 GROUP BY ALL
), p1 AS (
    SELECT a.place AS f, b.place AS t, coalesce(moves, 0) AS moves,
           coalesce(coalesce(moves, 0) / sum(moves) OVER (PARTITION BY a.place),
                    CASE WHEN a.place = b.place THEN 1 ELSE 0 END) AS p
    FROM statuses a CROSS JOIN statuses b LEFT JOIN moved ON f = a.place AND t = b.place
),
p2 AS (SELECT a.f, b.t, sum(a.p * b.p) AS p FROM p1 a JOIN p1 b ON a.t = b.f GROUP BY ALL),
p4 AS (SELECT a.f, b.t, sum(a.p * b.p) AS p FROM p2 a JOIN p2 b ON a.t = b.f GROUP BY ALL),
p8 AS (SELECT a.f, b.t, sum(a.p * b.p) AS p FROM p4 a JOIN p4 b ON a.t = b.f GROUP BY ALL),
p12 AS (SELECT a.f, b.t, sum(a.p * b.p) AS p FROM p8 a JOIN p4 b ON a.t = b.f GROUP BY ALL)
SELECT x.name AS from_status, y.name AS to_status, p1.moves, p1.p AS share, p12.p AS share_12_months
FROM p1 JOIN p12 ON p12.f = p1.f AND p12.t = p1.t JOIN statuses x ON x.place = p1.f JOIN statuses y ON y.place = p1.t
