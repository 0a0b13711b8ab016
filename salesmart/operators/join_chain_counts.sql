-- Row counts after each of the seven joins.
SELECT CAST(1 AS INTEGER) AS step, 'showtime' AS name, count(*) AS rows
FROM ticket t JOIN showtime s ON t.showtime_id = s.id
UNION ALL
SELECT 2, 'movie', count(*)
FROM ticket t JOIN showtime s ON t.showtime_id = s.id JOIN movie m ON s.movie_id = m.id
UNION ALL
SELECT 3, 'room', count(*)
FROM ticket t JOIN showtime s ON t.showtime_id = s.id JOIN movie m ON s.movie_id = m.id
JOIN room r ON s.room_id = r.id
UNION ALL
SELECT 4, 'cinema', count(*)
FROM ticket t JOIN showtime s ON t.showtime_id = s.id JOIN movie m ON s.movie_id = m.id
JOIN room r ON s.room_id = r.id JOIN cinema c ON r.cinema_id = c.id
UNION ALL
SELECT 5, 'invoice', count(*)
FROM ticket t JOIN showtime s ON t.showtime_id = s.id JOIN movie m ON s.movie_id = m.id
JOIN room r ON s.room_id = r.id JOIN cinema c ON r.cinema_id = c.id
JOIN invoice i ON t.invoice_id = i.id
UNION ALL
SELECT 6, 'productusage', count(*)
FROM ticket t JOIN showtime s ON t.showtime_id = s.id JOIN movie m ON s.movie_id = m.id
JOIN room r ON s.room_id = r.id JOIN cinema c ON r.cinema_id = c.id
JOIN invoice i ON t.invoice_id = i.id JOIN productusage u ON u.invoice_id = t.invoice_id
UNION ALL
SELECT 7, 'product', count(*)
FROM ticket t JOIN showtime s ON t.showtime_id = s.id JOIN movie m ON s.movie_id = m.id
JOIN room r ON s.room_id = r.id JOIN cinema c ON r.cinema_id = c.id
JOIN invoice i ON t.invoice_id = i.id JOIN productusage u ON u.invoice_id = t.invoice_id
JOIN product p ON u.product_id = p.id
