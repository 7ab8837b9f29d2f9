SELECT _id, id, updated_at FROM sale_docs WHERE updated_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND updated_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
