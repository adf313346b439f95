-- Per band threshold and shift of -1 or +1, stored snapshot rows whose band would change.
WITH m AS (
    SELECT CASE WHEN len(fiscal_data) > 0 THEN fiscal_data[len(fiscal_data)].measure_1 END AS x
    FROM customer_snapshots
),
t AS (SELECT * FROM (VALUES ('star', 20.0, 15.0, 10.0, 0), ('good', 20.0, 15.0, 10.0, 1),
                            ('average', 20.0, 15.0, 10.0, 2)) v(band, s, g, a, which)),
sh AS (SELECT * FROM (VALUES (-1.0), (1.0)) v(shift)),
b AS (
    SELECT t.band, sh.shift::DECIMAL(20,7) AS shift, m.x,
           CASE WHEN m.x > 20 THEN 'star' WHEN m.x > 15 THEN 'good' WHEN m.x > 10 THEN 'average' ELSE 'bad' END AS now,
           CASE WHEN m.x > t.s + CASE WHEN t.which = 0 THEN sh.shift ELSE 0 END THEN 'star'
                WHEN m.x > t.g + CASE WHEN t.which = 1 THEN sh.shift ELSE 0 END THEN 'good'
                WHEN m.x > t.a + CASE WHEN t.which = 2 THEN sh.shift ELSE 0 END THEN 'average'
                ELSE 'bad' END AS moved
    FROM m, t, sh
)
SELECT band, shift, count(*) FILTER (WHERE now <> moved) AS changed_rows,
       (SELECT count(*) FROM customer_snapshots) AS rows
FROM b GROUP BY band, shift
