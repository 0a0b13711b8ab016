-- Step 7: pairs whose product exists.
SELECT t.id AS ticket_id, t.showtime_id, t.invoice_id, t.price, s.movie_id, s.room_id, r.cinema_id,
       i.createDate, i.totalDiscount, i.totalAmount, u.product_id
FROM ticket t JOIN showtime s ON t.showtime_id = s.id JOIN movie m ON s.movie_id = m.id
JOIN room r ON s.room_id = r.id JOIN cinema c ON r.cinema_id = c.id
JOIN invoice i ON t.invoice_id = i.id
JOIN productusage u ON u.invoice_id = t.invoice_id
JOIN product p ON u.product_id = p.id
