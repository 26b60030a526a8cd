SELECT * FROM turnaround_fact
