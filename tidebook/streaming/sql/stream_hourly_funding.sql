-- Every funding hour, the running one included.
SELECT * FROM hourly_funding
