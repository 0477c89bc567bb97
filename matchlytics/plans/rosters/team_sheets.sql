-- One row per match and team, from the record that counts.
SELECT * FROM {delivered_sheets} WHERE record_no IN (SELECT seq FROM {first_records})
