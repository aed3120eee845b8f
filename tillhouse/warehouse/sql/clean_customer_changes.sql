WITH {{cleaning}}
SELECT * FROM clean_changes
