SELECT * EXCLUDE (plans, copy) FROM (SELECT *, unnest(range(plans)) AS copy FROM attach_fare)
