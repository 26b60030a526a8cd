SELECT root_cause, count(DISTINCT root_flight_id) AS chains, count(*) AS inheriting_legs, max(depth) AS longest_chain,
       sum(inherited_mins)::BIGINT AS inherited_mins
FROM knock_on_delays
GROUP BY 1
