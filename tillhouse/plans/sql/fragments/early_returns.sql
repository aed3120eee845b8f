returns_raw AS (SELECT * FROM returns_raw WHERE received_at < TIMESTAMP '2025-04-01')
