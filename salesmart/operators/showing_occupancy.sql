-- Tickets, capacity and double-booked seats of every showing.
SELECT s.id AS showtime_id, s.movie_id AS MovieSK, r.cinema_id AS CinemaSK, s.startTime, r.capacity,
       (SELECT COUNT(*) FROM ticket t WHERE t.showtime_id = s.id) AS tickets,
       (SELECT COUNT(*) FROM ticket t WHERE t.showtime_id = s.id) / CAST(NULLIF(r.capacity, 0) AS DOUBLE) AS occupancy,
       (SELECT COUNT(*) FROM (SELECT t.showtime_id FROM ticket t WHERE t.seat IS NOT NULL
                              GROUP BY t.showtime_id, t.seat HAVING COUNT(*) > 1) d
        WHERE d.showtime_id = s.id) AS double_booked_seats
FROM showtime s
LEFT JOIN room r ON s.room_id = r.id
