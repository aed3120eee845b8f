WITH {{cleaning}}
SELECT * FROM rejects
