SELECT * FROM (
    SELECT DISTINCT upper(texts[1]) AS iata_code, texts[2] AS airport_name, texts[3] AS city,
           upper(texts[4]) AS state, upper(texts[5]) AS country, numbers[6] AS latitude, numbers[7] AS longitude
    FROM (
        SELECT [nullif(trim(field, ' '), '') FOR field IN string_split(replace(line_text, chr(13), ''), ',')] AS texts,
               [if(regexp_full_match(field, '[+-]?[0-9]+([.][0-9]+)?'), try_cast(field AS DECIMAL(9, 6)), NULL)
                FOR field IN texts] AS numbers
        FROM airport_lines WHERE line_no > 1
    )
    WHERE len(texts) = 7 AND length(texts[1]) <= 3 AND length(texts[2]) <= 150 AND length(texts[3]) <= 100
      AND length(texts[4]) <= 2 AND length(texts[5]) <= 3
)
QUALIFY count(*) OVER (PARTITION BY iata_code) = 1
