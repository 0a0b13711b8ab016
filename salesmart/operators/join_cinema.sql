-- Step 4: rows whose room belongs to an existing cinema.
SELECT t.id AS ticket_id, t.showtime_id, t.invoice_id, t.price, s.movie_id, s.room_id, r.cinema_id
FROM ticket t JOIN showtime s ON t.showtime_id = s.id JOIN movie m ON s.movie_id = m.id
JOIN room r ON s.room_id = r.id JOIN cinema c ON r.cinema_id = c.id
