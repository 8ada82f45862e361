SELECT * FROM bills WHERE updated_at > TIMESTAMPTZ '2022-06-01 00:00:00+00'
