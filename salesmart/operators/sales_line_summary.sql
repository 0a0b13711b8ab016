-- Rows and revenue of the one-row-per-sale fact: tickets and concession lines apart.
WITH t AS (SELECT t.price
           FROM ticket t
           JOIN showtime s ON t.showtime_id = s.id
           JOIN movie m    ON s.movie_id = m.id
           JOIN room r     ON s.room_id = r.id
           JOIN cinema c   ON r.cinema_id = c.id
           JOIN invoice i  ON t.invoice_id = i.id),
     l AS (SELECT CAST(p.price * u.quantity AS DECIMAL(20,2)) AS amount
           FROM productusage u
           JOIN invoice i ON u.invoice_id = i.id
           JOIN product p ON u.product_id = p.id)
SELECT (SELECT count(*) FROM t) AS ticket_rows,
       (SELECT count(*) FROM l) AS line_rows,
       (SELECT CAST(sum(price) AS DECIMAL(20,2)) FROM t) AS ticket_revenue,
       (SELECT CAST(sum(amount) AS DECIMAL(20,2)) FROM l) AS line_revenue,
       CAST((SELECT coalesce(sum(price), 0) FROM t) + (SELECT coalesce(sum(amount), 0) FROM l)
            AS DECIMAL(20,2)) AS total_revenue
