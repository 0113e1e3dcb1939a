SELECT DISTINCT * FROM weather_responses
