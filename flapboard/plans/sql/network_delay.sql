-- The summed delay of all reportable running trains, null if zero: the divisor of every share.
SELECT nullif(sum(running_delay), 0) FROM {{reportable_departures}}
