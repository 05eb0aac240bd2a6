-- Each delivery once, with its delay.
SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay_sec FROM attempt_feed
