WITH ${requests}
SELECT request_id, accepted, bad_fields FROM verdicts
