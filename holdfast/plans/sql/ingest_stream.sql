SELECT * EXCLUDE header_complete FROM (${ingest_lenient}) WHERE header_complete
