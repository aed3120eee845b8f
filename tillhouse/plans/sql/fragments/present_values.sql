-- A select list that turns the spellings of a missing value into null.
src_row, received_at,
CASE WHEN COLUMNS(* EXCLUDE (src_row, received_at)) NOT IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
) THEN COLUMNS(* EXCLUDE (src_row, received_at)) END
