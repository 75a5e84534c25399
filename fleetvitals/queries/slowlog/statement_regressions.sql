WITH frequent AS (
    SELECT *, total_query_time_s / timed_calls AS mean FROM statement_digests WHERE timed_calls >= 5
)
SELECT later.instance, later.week, later.digest, later.timed_calls, earlier.timed_calls AS previous_calls,
       later.mean AS avg_query_time_s, earlier.mean AS previous_avg_s, later.mean / earlier.mean AS slowdown
FROM frequent AS later
JOIN frequent AS earlier
  ON earlier.instance = later.instance AND earlier.digest = later.digest AND earlier.week = later.week - 7
WHERE earlier.mean > 0 AND later.mean >= 2 * earlier.mean
