-- Every attempt is followed by taking each next step as early as possible.
WITH attempts AS (
    SELECT cart.app, cart.uid, [0, checkout.ms - cart.ms, submit.ms - cart.ms, done.ms - cart.ms] AS elapsed
    FROM (FROM visitor_events WHERE evt = 'pv' AND url = 'order/cart') cart
    ASOF LEFT JOIN (FROM visitor_events WHERE evt = 'pv' AND url = 'order/checkout') checkout
        ON checkout.app = cart.app AND checkout.uid = cart.uid AND cart.ms < checkout.ms
    ASOF LEFT JOIN (FROM visitor_events WHERE evt = 'cli' AND action = 'submitOrder') submit
        ON submit.app = cart.app AND submit.uid = cart.uid AND checkout.ms < submit.ms
    ASOF LEFT JOIN (FROM visitor_events WHERE evt = 'pv' AND url = 'order/done') done
        ON done.app = cart.app AND done.uid = cart.uid AND submit.ms < done.ms
)
SELECT app, step, count(DISTINCT uid) FILTER (elapsed[step] <= 3600000) AS visitors,
       visitors / count(DISTINCT uid) AS conversion
FROM attempts, (VALUES (1), (2), (3), (4)) AS steps (step) GROUP BY app, step
