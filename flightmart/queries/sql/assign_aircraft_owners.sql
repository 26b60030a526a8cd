SELECT tail_number, airline_owner AS previous_owner,
       coalesce(any_value(airline_code) FILTER (place = 1), airline_owner) AS airline_owner,
       coalesce(max(legs), 0) AS owner_legs, coalesce(sum(legs), 0)::BIGINT AS total_legs, count(legs) AS carriers
FROM aircraft LEFT JOIN carrier_ranking USING (tail_number)
GROUP BY 1, 2
