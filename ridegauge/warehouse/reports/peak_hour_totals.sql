-- Total requests per weekday (0 is Sunday), hour of day and city.
SELECT weekday, hour_of_day, city, total_requests
FROM vw_peak_hours_weekday
