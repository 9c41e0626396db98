SELECT * EXCLUDE (arrival_date, payload) FROM recharges
