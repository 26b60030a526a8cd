SELECT * EXCLUDE (bk_inbound, bk_outbound, any_cancelled) FROM leg_pairs
