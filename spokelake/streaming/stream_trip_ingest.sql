-- However it is batched, the stream ends with what one batch load gives.
SELECT * FROM {{trip_ingest}}
