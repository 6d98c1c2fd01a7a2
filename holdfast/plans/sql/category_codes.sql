WITH ${cleaning}
SELECT * FROM vocabulary
