-- Typed trips with the first rule each fails, which is null for a valid one.
SELECT * EXCLUDE (payment_type, ratecodeid, reissued) FROM typed_editions WHERE NOT reissued
