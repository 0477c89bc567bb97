-- The roster entries of the archived matches.
WITH sheets AS {team_sheets}
SELECT * FROM {sheet_entries}
