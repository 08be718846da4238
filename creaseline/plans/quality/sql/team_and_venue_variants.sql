WITH forms AS (
    SELECT kind, name, replace(replace(lower(nfc_normalize(name)), '.', ''), ' ', '') AS form
    FROM (
        SELECT 'team' AS kind, team_name AS name FROM teams
        UNION ALL SELECT 'venue', venue_name FROM venues
    )
    WHERE form <> ''
), shortened AS (
    SELECT *, [form[:i - 1] || form[i + 1:] FOR i IN generate_series(1, length(form))] AS cuts
    FROM forms
)
SELECT a.kind, a.name AS name_a, b.name AS name_b, (a.form <> b.form)::BIGINT AS distance
FROM shortened a JOIN shortened b ON a.kind = b.kind AND a.name < b.name
WHERE list_contains(a.cuts, b.form) OR list_contains(b.cuts, a.form)
    OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.cuts, b.cuts)])
