WITH split AS (
    SELECT line_no, line_text, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM player_csv_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
), fields AS (
    SELECT line_no,
           [nullif(CASE WHEN r[1] = '"' THEN replace(r[2:-2], '""', '"') ELSE r END, '') FOR r IN raw] AS texts,
           [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END FOR t IN texts] AS numbers
    FROM split WHERE len(raw) = 9 AND array_to_string(raw, ',') = line_text
)
SELECT line_no, numbers[9] AS player_id, texts[1] AS player_name, texts[2] AS birth_area, texts[3] AS birth_date,
       texts[4] AS foot, texts[5] AS player_role, TRY_CAST(numbers[6] AS INTEGER) AS height_cm,
       texts[7] AS passport_area, TRY_CAST(numbers[8] AS INTEGER) AS weight_kg, 0 AS score
FROM fields WHERE numbers[9] IS NOT NULL
