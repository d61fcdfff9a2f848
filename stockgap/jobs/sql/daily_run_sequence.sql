-- uses: sequence_period as run_period, daily_run
-- A run's prices reach only days that later runs refresh, so the final history prices every day.
SELECT * FROM daily_run
