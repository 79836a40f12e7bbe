-- The alerts with their time as a plain UTC timestamp.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM alerts
