-- The session rows that have a visitor id.
SELECT * FROM web_sessions WHERE clientid <> 'null'
