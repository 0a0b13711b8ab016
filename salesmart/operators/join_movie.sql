-- Step 2: tickets whose showing's movie exists.
SELECT t.id AS ticket_id, t.showtime_id, t.invoice_id, t.price, s.movie_id, s.room_id
FROM ticket t JOIN showtime s ON t.showtime_id = s.id JOIN movie m ON s.movie_id = m.id
