-- DuckDB's levenshtein counts bytes, so it only narrows the pairs; edits are tested by character.
WITH forms AS (
    SELECT player_name, replace(replace(lower(nfc_normalize(player_name)), '.', ''), ' ', '') AS form
    FROM players WHERE form <> ''
)
SELECT a.player_name AS name_a, b.player_name AS name_b, (a.form <> b.form)::BIGINT AS distance
FROM forms a JOIN forms b ON a.player_name < b.player_name
WHERE CASE WHEN levenshtein(a.form, b.form) <= 4 THEN list_bool_or([
    left(a.form, i) = left(b.form, i) AND (
        substr(a.form, i + 2) IN (substr(b.form, i + 1), substr(b.form, i + 2))
        OR substr(a.form, i + 1) = substr(b.form, i + 2)
    )
    FOR i IN range(0, length(a.form) + 1)
]) END
