SELECT dimension, code, count(*) AS legs, count(*) FILTER (arrival_delay >= 15) AS delayed_legs,
       count(*) FILTER (cancelled) AS cancelled_legs,
       count(*) FILTER (NOT cancelled AND coalesce(arrival_delay, 0) < 15) / legs AS on_time_rate,
       cancelled_legs / legs AS cancellation_rate
FROM (
    SELECT *, unnest(['airline', 'airport']) AS dimension, unnest([airline_code, origin_code]) AS code FROM fact_legs
)
GROUP BY 1, 2
