-- The aircraft of the registration and model files, without owners.
WITH registrations AS (
    SELECT * FROM (
        SELECT DISTINCT upper(texts[1]) AS registration, texts[3] AS code, texts[5] AS built, texts[20] AS engine
        FROM (
            SELECT [nullif(trim(f, ' '), '') FOR f IN string_split(replace(line_text, chr(13), ''), ',')] AS texts
            FROM registry_lines WHERE line_no > 1
        )
        WHERE len(texts) = 35 AND texts[1] IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY registration) = 1
), models AS (
    SELECT * FROM (
        SELECT DISTINCT upper(texts[1]) AS code, texts[2] AS maker, texts[3] AS model,
               texts[8] AS engines, texts[9] AS seats
        FROM (
            SELECT [nullif(trim(f, ' '), '') FOR f IN string_split(replace(line_text, chr(13), ''), ',')] AS texts
            FROM model_lines WHERE line_no > 1
        )
        WHERE len(texts) = 14 AND texts[1] IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY code) = 1
)
SELECT 'N' || registration AS tail_number, maker AS manufacturer, model AS model_name,
       if(regexp_full_match(built, '[+-]?[0-9]+'), try_cast(built AS SMALLINT), NULL) AS year_manufactured,
       CASE engine WHEN '1' THEN 'Reciprocating' WHEN '2' THEN 'Turbo-prop' WHEN '3' THEN 'Turbo-shaft'
                   WHEN '4' THEN 'Turbo-jet' WHEN '5' THEN 'Turbo-fan' ELSE 'Other' END AS engine_type,
       if(regexp_full_match(engines, '[+-]?[0-9]+'), try_cast(engines AS UTINYINT), NULL)::SMALLINT AS no_engines,
       if(regexp_full_match(seats, '[+-]?[0-9]+'), try_cast(seats AS SMALLINT), NULL) AS no_seats
FROM registrations LEFT JOIN models USING (code)
