-- Up to when windows are closed before and after each of the three deliveries.
SELECT run::INTEGER AS run,
       (SELECT max(timestamp) FROM streamed WHERE delivery < run) - INTERVAL 10 MINUTE
           AS closed_before,
       (SELECT max(timestamp) FROM streamed WHERE delivery <= run) - INTERVAL 10 MINUTE
           AS closed_after
FROM range(1, 4) AS runs(run)
