SELECT day::DATE AS run_ds FROM generate_series(DATE '2024-07-01', DATE '2025-06-30', INTERVAL 1 DAY) days(day)
