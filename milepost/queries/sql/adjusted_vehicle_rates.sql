-- Each vehicle's disengagements over the sum of the fleet's rate in each of its events' conditions.
WITH events AS (
    SELECT vehicle_id, disengagement,
           avg((disengagement IS TRUE)::INT) OVER (
               PARTITION BY weather, if(speed_mph BETWEEN 0 AND 120, floor(speed_mph / 10), NULL)
           ) AS fleet_rate
    FROM ${dedup_events}
    WHERE autopilot_engaged AND vehicle_id IS NOT NULL
),
vehicles AS (
    SELECT vehicle_id, count(*) AS n, count(*) FILTER (disengagement) AS k, sum(fleet_rate) AS e
    FROM events
    GROUP BY vehicle_id
)
SELECT vehicle_id, n AS autopilot_events, k AS disengagements, e AS expected,
       k / nullif(e, 0) AS ratio,
       if(k = 0, 0, k * (1 - 1 / (9 * k) - 1.96 / (3 * sqrt(k))) ** 3) / nullif(e, 0) AS ratio_low,
       (k + 1) * (1 - 1 / (9 * k + 9) + 1.96 / (3 * sqrt(k + 1))) ** 3 / nullif(e, 0) AS ratio_high,
       CASE WHEN ratio_low > 1 THEN 'higher' WHEN ratio_high < 1 THEN 'lower' ELSE 'similar' END
           AS versus_fleet
FROM vehicles
