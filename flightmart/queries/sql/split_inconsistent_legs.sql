SELECT flight_id, cancelled, arrival_time,
       if(cancelled AND arrival_time IS NOT NULL, 'inconsistent', 'valid') AS verdict
FROM flights
