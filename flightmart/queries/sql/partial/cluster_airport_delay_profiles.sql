SELECT airport_code, carrier / total AS carrier_share, nas / total AS nas_share, weather / total AS weather_share,
       security / total AS security_share, late_aircraft / total AS late_aircraft_share
FROM (
    SELECT iata_code AS airport_code, sum(greatest(airline_delay, 0)) AS carrier,
           sum(greatest(air_system_delay, 0)) AS nas, sum(greatest(weather_delay, 0)) AS weather,
           sum(greatest(security_delay, 0)) AS security, sum(greatest(late_aircraft_delay, 0)) AS late_aircraft,
           carrier + nas + weather + security + late_aircraft AS total
    FROM flights JOIN airports ON iata_code = origin_airport
    GROUP BY 1
)
WHERE total > 0
