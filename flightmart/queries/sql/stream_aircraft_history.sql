WITH days AS (
    SELECT upper(trim(tail_number, ' ')) AS tail, staging_date::DATE AS day,
           coalesce(engine_type, 'Unknown') AS engine, airline_owner, manufacturer, model_name
    FROM aircraft_staging
    WHERE trim(tail_number, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY tail, day ORDER BY staging_date DESC, stage_id DESC) = 1
), openings AS (
    SELECT * FROM days
    WINDOW history AS (PARTITION BY tail ORDER BY day)
    QUALIFY engine IS DISTINCT FROM lag(engine) OVER history
         OR airline_owner IS DISTINCT FROM lag(airline_owner) OVER history
), latest AS (
    SELECT tail, manufacturer, model_name FROM days QUALIFY day = max(day) OVER (PARTITION BY tail)
)
SELECT tail AS tail_number, if(row_number() OVER history = 1, DATE '1900-01-01', day) AS valid_from,
       coalesce(lead(day) OVER history - 1, DATE '9999-12-31') AS valid_to,
       lead(day) OVER history IS NULL AS is_active,
       engine AS engine_type, airline_owner, latest.manufacturer, latest.model_name
FROM openings JOIN latest USING (tail)
WINDOW history AS (PARTITION BY tail ORDER BY day)
