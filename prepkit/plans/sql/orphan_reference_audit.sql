WITH refs AS (
  SELECT 'trips.start_station_id' AS reference, CAST(start_station_id AS VARCHAR) AS value, 'station' AS kind FROM trips
  UNION ALL SELECT 'trips.end_station_id', CAST(end_station_id AS VARCHAR), 'station' FROM trips
  UNION ALL SELECT 'station_changes.station_id', CAST(station_id AS VARCHAR), 'station' FROM station_changes
  UNION ALL SELECT 'ride_accounts.trip_id', CAST(trip_id AS VARCHAR), 'trip' FROM ride_accounts
  UNION ALL SELECT 'ride_accounts.user_id', lower(trim(user_id, ' ')), 'user' FROM ride_accounts
  UNION ALL SELECT 'purchases.user_id', lower(trim(user_id, ' ')), 'user' FROM purchases
  UNION ALL SELECT 'baskets.user_id', lower(trim(user_id, ' ')), 'user' FROM baskets),
targets AS (
  SELECT CAST(station_id AS VARCHAR) AS value, 'station' AS kind FROM stations
  UNION SELECT CAST(trip_id AS VARCHAR), 'trip' FROM trips
  UNION SELECT lower(trim(user_id, ' ')), 'user' FROM user_accounts)
SELECT reference, value, count(*) AS rows FROM refs ANTI JOIN targets USING (value, kind)
WHERE value IS NOT NULL AND value <> '' GROUP BY reference, value
