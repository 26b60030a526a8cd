SELECT * FROM (
    SELECT DISTINCT upper(texts[1]) AS iata_code, texts[2] AS airline_name
    FROM (
        SELECT [nullif(trim(field, ' '), '') FOR field IN string_split(replace(line_text, chr(13), ''), ',')] AS texts
        FROM airline_lines WHERE line_no > 1
    )
    WHERE len(texts) = 2 AND length(texts[1]) <= 2 AND length(texts[2]) <= 100
)
QUALIFY count(*) OVER (PARTITION BY iata_code) = 1
