-- The fields of each flight line as text, as whole numbers and as doubles.
SELECT file_name, line_no,
       [nullif(trim(field, ' '), '') FOR field IN string_split(replace(line_text, chr(13), ''), ',')] AS texts,
       [if(regexp_full_match(field, '[+-]?[0-9]+'), try_cast(field AS INT), NULL) FOR field IN texts] AS ints,
       [if(regexp_full_match(field, '[+-]?[0-9]+([.][0-9]+)?') AND isfinite(try_cast(field AS DOUBLE)),
           try_cast(field AS DOUBLE), NULL) FOR field IN texts] AS doubles,
       CASE WHEN len(texts) <> 31 THEN 'malformed'
            WHEN len([n FOR n IN ints[1:4] IF n BETWEEN -32768 AND 32767]) = 4 AND ints[6] IS NOT NULL
             AND texts[5] IS NOT NULL AND texts[8] IS NOT NULL AND texts[9] IS NOT NULL
             AND ints[24] BETWEEN 0 AND 255 AND ints[25] BETWEEN 0 AND 255 THEN 'loaded'
            ELSE 'rejected' END AS outcome
FROM flight_lines
