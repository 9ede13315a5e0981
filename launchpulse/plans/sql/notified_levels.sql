-- Distinct (product, vote count) pairs of the notification ledger.
SELECT DISTINCT product_id, num_votes FROM notifications
