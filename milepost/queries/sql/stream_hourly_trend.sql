-- The hourly trend of the punctual rows alone.
FROM ${hourly_trend of punctual_rows}
